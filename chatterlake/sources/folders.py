"""File system helpers that work on any Hadoop-compatible storage."""

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession | SparkContext, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()
