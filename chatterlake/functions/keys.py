"""Surrogate keys for posts, comments and users."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_ID = "_null_"


def surrogate_key(
    native_id: Column | str, platform: Column | str = "platform"
) -> Column:
    """Return the MD5 hash of `<platform>-<id>`. It is never null and differs across platforms for the same ID."""
    return F.md5(F.concat_ws("-", platform, F.coalesce(native_id, F.lit(NULL_ID))))
