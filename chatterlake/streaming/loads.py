"""Streaming ingestion into bronze. Each micro-batch runs the idempotent batch load."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chatterlake.ingestion.batches import load_batches
from chatterlake.ingestion.staged import merge_staged
from chatterlake.sources.warehouse import Warehouse


def merge_staged_stream(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge staged events as they arrive. Deduplicating against bronze catches arbitrarily late duplicates."""
    return staged.writeStream.foreachBatch(
        lambda batch_df, _: merge_staged(warehouse, batch_df)
    )


def load_batch_stream(batches: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load scrape batches as they arrive. Failed and skipped batches are recorded and do not stop the stream."""
    return batches.writeStream.foreachBatch(
        lambda batch_df, _: load_batches(warehouse, batch_df)
    )
