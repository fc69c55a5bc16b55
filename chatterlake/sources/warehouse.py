"""The bronze, silver and gold layers of one environment."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatterlake.sources import folders
from chatterlake.sources.scratch import new_scratch_folder
from chatterlake.sources.table import Table

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
PRODUCTION = "prod"


@dataclass(frozen=True)
class TableSpec:
    """Name and layout of a stored table, declared by the module that populates it."""

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    schema: str | None = None


class Warehouse:
    """Manage the tables under `<location>/<namespace>/<name>` and their Spark catalog entries."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        environment: str = PRODUCTION,
        catalog_prefix: str = "",
    ):
        if not re.fullmatch(r"[a-z0-9_]+", environment):
            raise ValueError(
                f"An environment is named with a-z, 0-9 and underscores, not {environment!r}"
            )
        self.spark = spark
        self.location = folders.qualify_path(spark, location)
        self.environment = environment
        self._catalog_prefix = catalog_prefix
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, environment: str = PRODUCTION
    ) -> "Warehouse":
        """Create an empty temporary warehouse. In a persistent catalog, namespaces are prefixed to avoid collisions."""
        is_persistent_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        return cls(
            spark,
            new_scratch_folder(spark),
            environment,
            "scratch_" if is_persistent_catalog else "",
        )

    @classmethod
    def at(
        cls, spark: SparkSession, location: str | None, environment: str = PRODUCTION
    ) -> "Warehouse":
        """Return the warehouse at `location`, or a new one in scratch space if no location is given."""
        return (
            cls(spark, location, environment)
            if location
            else cls.in_scratch(spark, environment)
        )

    def namespace(self, layer: str) -> str:
        """Return the layer name, suffixed with the environment outside production (e.g. `gold_dev`)."""
        return (
            layer if self.environment == PRODUCTION else f"{layer}_{self.environment}"
        )

    def folder(self, layer: str, name: str) -> str:
        return f"{self.location}/{self.namespace(layer)}/{name}"

    def table(self, spec: TableSpec) -> Table:
        table = Table(
            self.spark,
            self.folder(spec.layer, spec.name),
            spec.key,
            spec.partition_by,
            spec.schema,
        )
        return self._tables.setdefault(spec, table)

    def create_namespaces(self) -> None:
        for namespace in map(self.namespace, LAYERS):
            location = _quote_sql_string(f"{self.location}/{namespace}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._catalog_prefix}{namespace} LOCATION {location}"
            )

    def catalog_name(self, spec: TableSpec) -> str:
        return f"{self._catalog_prefix}{self.namespace(spec.layer)}.{spec.name}"

    def publish(self, spec: TableSpec) -> DataFrame:
        """Register the table's latest version in the catalog for SQL consumers, and return its rows.

        The entry is an external table, or a view if there are change sets to apply to the snapshot.
        """
        table = self.table(spec)
        rows = table.read()
        if table.has_changes():
            self.define_view(spec, table.query())
        else:
            self._define_table(spec, rows, table.snapshot_folder())
        return rows

    def define_view(self, spec: TableSpec, query: str) -> DataFrame:
        name = self.catalog_name(spec)
        if self._entry_kind(name) == "TABLE":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def expired_folders(self) -> list[str]:
        """Return the superseded folders of all tables."""
        return [
            folder
            for layer in LAYERS
            for name in folders.children(
                self.spark, f"{self.location}/{self.namespace(layer)}"
            )
            for folder in Table(self.spark, self.folder(layer, name)).expired()
        ]

    def _define_table(self, spec: TableSpec, rows: DataFrame, folder: str) -> None:
        name = self.catalog_name(spec)
        sql = self.spark.sql
        kind = self._entry_kind(name)
        can_reuse = kind == "TABLE" and self.spark.table(name).dtypes == rows.dtypes
        if can_reuse and spec.partition_by:
            # SET LOCATION does not update the locations of partitions already registered in the catalog.
            can_reuse = ("Location", folder) in [
                row[:2] for row in sql(f"DESCRIBE EXTENDED {name}").collect()
            ]
        if can_reuse:
            sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(folder)}")
        else:
            if kind:
                sql(f"DROP {kind} {name}")
            partition_clause = (
                f"PARTITIONED BY ({', '.join(spec.partition_by)})"
                if spec.partition_by
                else ""
            )
            sql(
                f"CREATE TABLE {name} ({rows.schema.toDDL()}) USING parquet {partition_clause} LOCATION {_quote_sql_string(folder)}"
            )
        if spec.partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _entry_kind(self, name: str) -> str | None:
        """Return TABLE, VIEW, or None if absent. Raise for a managed table, as dropping it would delete its files."""
        if not self.spark.catalog.tableExists(name):
            return None
        kind = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
            self.spark.catalog.getTable(name).tableType
        )
        if kind is None:
            raise RuntimeError(
                f"{name} is a managed table; replacing it would delete its files."
            )
        return kind


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
