"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatterlake.ingestion.bronze import EVENTS
from chatterlake.session import default_settings, is_local
from chatterlake.sources.inputs import SCHEMAS, read_input
from chatterlake.sources.scratch import new_scratch_folder
from chatterlake.sources.warehouse import Warehouse

# Builds the writer for a streaming DataFrame. Nothing runs until the writer is started.
StreamJob = Callable[[DataFrame], DataStreamWriter]

# Without a watermark, state grows with the comments seen. RocksDB keeps it on disk, and checkpoints only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession, inbox_dir: str, table_name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox_dir`, using the schema of the input table `table_name`.

    `max_bytes` limits the size of a micro-batch; remaining files are deferred to the next one.
    """
    return _read_file_stream(spark, inbox_dir, SCHEMAS[table_name], max_bytes)


def stream_bronze(warehouse: Warehouse, max_bytes: int | None = None) -> DataFrame:
    """Stream the existing events in the bronze table, followed by those added by later merges."""
    return _read_file_stream(
        warehouse.spark,
        warehouse.table(EVENTS).snapshot_folder(),
        EVENTS.schema,
        max_bytes,
    )


def _read_file_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int | None
) -> DataFrame:
    options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query with a trigger `interval` such as `5 minutes`, or by default process available data and stop."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # Each shuffle partition gets a permanent state store, and Spark's default of 200 is too many for one machine.
    sc = spark.sparkContext
    local_settings = (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        if is_local(sc)
        else {}
    )
    with default_settings(spark, STATE_SETTINGS | local_settings):
        return triggered_writer.option("checkpointLocation", checkpoint).start()


def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    arrival_col: str,
    job: StreamJob,
    n_batches: int = 3,
) -> None:
    """Replay an input table through a streaming job in roughly equal batches, ordered by `arrival_col`.

    `arrival_col` must not contain nulls. Like a scheduled job, the query stops after each batch and resumes from its
    checkpoint for the next.
    """
    df = read_input(spark, data_dir, name)
    scratch_dir = new_scratch_folder(spark)
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    upper_bounds = df.agg(
        F.percentile_approx(arrival_col, quantiles).cast("array<string>")
    ).first()[0] or [None]
    for lower_bound, upper_bound in pairwise([None, *upper_bounds[:-1], None]):
        batch_df = (
            df if lower_bound is None else df.filter(F.col(arrival_col) > lower_bound)
        )
        batch_df = (
            batch_df
            if upper_bound is None
            else batch_df.filter(F.col(arrival_col) <= upper_bound)
        )
        batch_df.write.mode("append").parquet(f"{scratch_dir}/inbox")
        start(
            spark,
            job(read_inbox(spark, f"{scratch_dir}/inbox", name)),
            f"{scratch_dir}/checkpoint",
        ).awaitTermination()
