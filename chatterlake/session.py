"""Spark session settings and a helper for running independent jobs concurrently. Settings do not affect results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# Platforms send the same field with different types. Shredding these payloads doubles the load cost for no benefit.
UNSHREDDED_VARIANTS = {"spark.sql.variant.inferShreddingSchema": "false"}

SETTINGS = {
    **UNSHREDDED_VARIANTS,
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Payloads and text compress well and are expensive to scan, so even small inputs benefit from more partitions.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A refresh compiles several hundred codegen stages, many of them repeated.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SETTINGS`, overridden by `settings`."""
    builder = SparkSession.builder.appName("chatterlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(context: SparkContext) -> bool:
    """Return whether Spark is running in local mode."""
    return context.master.startswith("local")


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session for the duration of a `with` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to make use of idle cores.

    Results are returned in submission order. If a job fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
