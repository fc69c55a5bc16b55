"""Helpers for running NumPy code on text columns inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import chatterlake
from chatterlake.llm.arrays import run_start_mask, string_bytes
from chatterlake.llm.columns import text_or_empty, with_struct_fields
from chatterlake.sources import folders
from chatterlake.sources.scratch import new_scratch_folder

SLICE_BYTES = 1 << 20


def map_texts(
    df: DataFrame,
    text: str,
    func: Callable[[pa.Array], pa.StructArray],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to the `text` column and add the `fields` it returns as columns, without a shuffle.

    `func` receives whole texts in slices of about `slice_bytes`, so memory usage scales with that size and the
    longest text. Nulls are passed as empty strings. No other column is sent to Python.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts.cast(pa.string()), slice_bytes):
                yield func(text_slice)
                pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession.sparkContext)
    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    text_udf = F.arrow_udf(process_batches, f"struct<{fields}>").asNondeterministic()
    return with_struct_fields(df, text_udf(F.make_valid_utf8(text_or_empty(text))))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Iterate over slices of consecutive texts whose start offsets fall in the same block of `slice_bytes` bytes."""
    _, offsets = string_bytes(texts)
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // slice_bytes))
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


@cache
def ship_library(context: SparkContext) -> None:
    """Distribute this package as a zip file so executors can import it even if it is not installed on them."""
    package = Path(chatterlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    file_system, path = folders.resolve_hadoop_path(
        context, f"{new_scratch_folder(SparkSession.active())}.zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(file_system.makeQualified(path).toString())
