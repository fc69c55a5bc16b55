"""A merge-on-read Parquet table that stays readable if a write is interrupted."""

import logging
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatterlake.operators.merge import filter_new_rows, diff_columns, anti_join_keys
from chatterlake.sources import folders
from chatterlake.sources.scratch import materialized

log = logging.getLogger(__name__)

MAX_CHANGE_SETS = 16
# Compaction writes a new snapshot only once the change sets reach this fraction of the current one's size in bytes.
COMPACTION_RATIO = 0.1

_FOLDER_PATTERN = re.compile(r"(\d+)-(snapshot|changes|all-changes)")
_DELETED_COLUMN = "_deleted"


class Table:
    """A table stored as versioned Parquet folders under one location. Supports one writer at a time.

    `replace` writes a new snapshot folder. `upsert` writes only the changed rows, so its cost scales with the size
    of the change rather than the table. A folder is committed once Spark writes its `_SUCCESS` marker. Nothing is
    overwritten or deleted; `expired` lists the folders that a retention policy may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._declared_schema = schema
        self._written_schemas: dict[str, StructType] = {}
        self._counts: dict[str, int] = {}

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return the latest snapshot with its change sets applied. Later writes are not visible in the result."""
        snapshot, *change_sets = self._current(required=True)
        if not change_sets:
            return self._read(snapshot)
        changes = self._newest(change_sets)
        unchanged = anti_join_keys(
            self._read(snapshot), changes, self.key, sum(map(self._count, change_sets))
        )
        upserted = changes.filter(~F.col(_DELETED_COLUMN)).drop(_DELETED_COLUMN)
        return unchanged.unionByName(upserted, allowMissingColumns=True).select(
            *upserted.columns
        )

    def query(self) -> str:
        """Return the SQL equivalent of `read`, for use in a catalog view."""
        snapshot, *change_sets = [
            f"parquet.`{folder}`" for folder in self._current(required=True)
        ]
        if not change_sets:
            return f"SELECT * FROM {snapshot}"
        changes = " UNION ALL ".join(
            f"SELECT *, {n} AS _version FROM {source}"
            for n, source in enumerate(change_sets)
        )
        return f"""
            WITH changes AS ({changes})
            SELECT * FROM {snapshot} AS snapshot
            ANTI JOIN changes ON {" AND ".join(f"snapshot.{column} <=> changes.{column}" for column in self.key)}
            UNION ALL
            SELECT * EXCEPT ({_DELETED_COLUMN}, _version, _age)
            FROM (SELECT *, rank() OVER (PARTITION BY {", ".join(self.key)} ORDER BY _version DESC) _age FROM changes)
            WHERE _age = 1 AND NOT {_DELETED_COLUMN}
        """

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with `rows` and return the new snapshot."""
        return self._read(self._write(rows, "snapshot"))

    def insert_missing(self, rows: DataFrame, at_most: int | None = None) -> int:
        """Insert rows whose key is not yet in the table and return their count. Keys in `rows` must be unique.

        Nothing is written if there are no new rows. Appending to the current snapshot is not atomic, so readers may
        see a partial write. Retrying an interrupted call inserts the remaining rows. Pass `at_most`, a known upper
        bound on the number of `rows`, to avoid counting them.
        """
        active_folders = self._current()
        if not active_folders:
            return self.replace(rows).count()
        with materialized(
            filter_new_rows(rows, self.read(), self.key, at_most)
        ) as new_rows:
            inserted_count = new_rows.count()
            if inserted_count and len(active_folders) == 1:
                # Without rebalancing, every task would write a small file to every partition.
                rebalanced = (
                    new_rows.hint("rebalance", *self.partition_by)
                    if self.partition_by
                    else new_rows
                )
                self.append(rebalanced)
            elif inserted_count:
                self.upsert(new_rows)
        return inserted_count

    def append(self, rows: DataFrame) -> None:
        """Append rows in a single write. They must match the table's schema and contain only new keys.

        Rows go into the current snapshot, so an interrupted append may leave a partial write. Any change sets are
        first compacted into a new snapshot; otherwise no existing rows are read or rewritten.
        """
        active_folders = self._current()
        if not active_folders:
            self.replace(rows)
            return
        snapshot = (
            active_folders[0]
            if len(active_folders) == 1
            else self._write(self.read(), "snapshot")
        )
        # The default committer would also commit leftover output from the completed tasks of a killed append.
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.algorithm.version", "2"
        )
        writer.partitionBy(*self.partition_by).mode("append").parquet(snapshot)

    def upsert(self, rows: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Replace all existing rows for each key in `rows`, insert new keys, and delete `deleted_keys` not in `rows`.

        The table schema evolves to match `rows`. A schema change rewrites the table, with nulls in the new columns
        of existing rows. Otherwise an empty change set writes nothing. Once `MAX_CHANGE_SETS` accumulate, they are
        compacted into one change set, or into a new snapshot if they reach `COMPACTION_RATIO` of the snapshot size.
        """
        active_folders = self._current()
        if not active_folders:
            self.replace(rows)
            return
        snapshot = self._read(active_folders[0])
        change_sets = active_folders[1:]
        changes = rows.withColumn(_DELETED_COLUMN, F.lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.select(
                *self.key, F.lit(True).alias(_DELETED_COLUMN)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        with materialized(changes) as pending_changes:
            change_count = pending_changes.count()
            if not change_count and snapshot.dtypes == rows.dtypes:
                return
            change_sets.append(self._write(pending_changes, "changes"))
            self._counts[change_sets[-1]] = change_count

        if snapshot.dtypes != rows.dtypes:
            log.info(
                "Rewriting %s; columns added: %s, removed: %s",
                self.location,
                *diff_columns(snapshot, rows),
            )
            self.replace(self.read())
        elif len(change_sets) >= MAX_CHANGE_SETS:
            get_size = partial(folders.size, self.spark)
            if sum(map(get_size, change_sets)) >= COMPACTION_RATIO * get_size(
                active_folders[0]
            ):
                self.replace(self.read())
            else:
                self._write(self._newest(change_sets), "all-changes")

    def version(self) -> str:
        """Return the name of the latest committed folder. Every write except an append creates a new version."""
        return self._current(required=True)[-1].rpartition("/")[2]

    def snapshot_folder(self) -> str:
        """Return the latest snapshot's Parquet folder. It holds the full table unless `has_changes` is true."""
        return self._current(required=True)[0]

    def has_changes(self) -> bool:
        return len(self._current()) > 1

    def expired(self) -> list[str]:
        """Return the folders superseded by a newer snapshot or compacted change set."""
        active = self._current()
        return [
            folder
            for folder in self._folders()
            if active and folder < active[-1] and folder not in active
        ]

    def _folders(self) -> list[str]:
        names = folders.children(self.spark, self.location)
        return [
            f"{self.location}/{name}"
            for name in names
            if _FOLDER_PATTERN.fullmatch(name)
        ]

    def _current(self, required: bool = False) -> list[str]:
        """Return the latest committed snapshot, followed by later committed change sets that are not superseded."""
        active_folders = []
        for folder in reversed(self._folders()):
            is_superseded = (
                active_folders
                and active_folders[0].endswith("all-changes")
                and folder.endswith("changes")
            )
            if not is_superseded and folders.exists(self.spark, f"{folder}/_SUCCESS"):
                active_folders.insert(0, folder)
                if folder.endswith("snapshot"):
                    return active_folders
        if required:
            raise FileNotFoundError(f"No table is stored at {self.location}")
        return []

    def _newest(self, change_sets: list[str]) -> DataFrame:
        """Return each key's rows from the latest change set that contains the key."""
        change_dfs = [self._read(folder) for folder in change_sets]
        if len(change_dfs) == 1:
            return change_dfs[0]
        changes = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [
                df.withColumn("_version", F.lit(version))
                for version, df in enumerate(change_dfs)
            ],
        )
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return (
            changes.withColumn("_age", version_rank)
            .filter("_age = 1")
            .select(*change_dfs[-1].columns)
        )

    def _count(self, change_set: str) -> int:
        if change_set not in self._counts:
            self._counts[change_set] = self._read(change_set).count()
        return self._counts[change_set]

    def _read(self, folder: str) -> DataFrame:
        schema = self._written_schemas.get(folder)
        if schema is None and self._declared_schema:
            schema = self._declared_schema + (
                f", {_DELETED_COLUMN} boolean" if folder.endswith("changes") else ""
            )
        return self.spark.read.load(folder, "parquet", schema)

    def _write(self, rows: DataFrame, kind: str) -> str:
        versions = [
            int(_FOLDER_PATTERN.match(folder.rpartition("/")[2])[1])
            for folder in self._folders()
        ]
        folder = f"{self.location}/{max(versions, default=0) + 1:09d}-{kind}"
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(folder)
        self._written_schemas[folder] = rows.schema
        return folder
