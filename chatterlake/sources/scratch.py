"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chatterlake.session import is_local
from chatterlake.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession) -> str:
    """A new location under the shared folder named in `spark.checkpoint.dir`. It lasts until the application ends."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    return f"{_get_application_folder(context, checkpoint_dir)}/{uuid.uuid4().hex}"


@cache
def _get_application_folder(context: SparkContext, shared: str | None) -> str:
    if not shared and not is_local(context):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    folder = f"{(shared or tempfile.gettempdir()).rstrip('/')}/chatterlake-{uuid.uuid4().hex}"
    file_system, path = folders.resolve_hadoop_path(context, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner accurate size statistics.
    """
    return _materialize(rows, new_scratch_folder(rows.sparkSession))


def materialize_measuring(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return the named aggregate metrics observed during the write."""
    return _store_with_metrics(rows, metrics, materialize)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit so that long-running streams do not accumulate scratch data."""
    scratch_folder = new_scratch_folder(rows.sparkSession)
    try:
        yield _materialize(rows, scratch_folder)
    finally:
        _delete_scratch_folder(rows.sparkSession, scratch_folder)


class LoopCheckpointer:
    """Checkpoint each loop iteration and delete the previous checkpoint, so at most two exist at a time.

    A returned DataFrame can no longer be read once the next one is materialized.
    """

    def __init__(self):
        self._own_folder: str | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        new_folder = new_scratch_folder(rows.sparkSession)
        materialized_rows = _materialize(rows, new_folder)
        if self._own_folder:
            _delete_scratch_folder(rows.sparkSession, self._own_folder)
        self._own_folder = new_folder
        return materialized_rows

    def materialize_measuring(
        self, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict]:
        return _store_with_metrics(rows, metrics, self.materialize)


def _store_with_metrics(
    rows: DataFrame,
    metrics: Sequence[Column],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    materialized_rows = materialize_fn(rows.observe(observation, *metrics))
    return materialized_rows, observation.get


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = folders.resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(path, True)


def _materialize(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
