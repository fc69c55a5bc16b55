"""Map-side deduplication for cases where Spark does not deduplicate before the shuffle."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle or state. Duplicates across batches remain.

    Streaming deduplication and joins shuffle every input row, so all duplicates of a row would go to one task.
    This step leaves at most one copy per Arrow batch (10,000 rows by default).
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
