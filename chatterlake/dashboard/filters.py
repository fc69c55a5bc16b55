"""Build the dashboard's filter options and apply saved filters to posts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.columns import switch
from chatterlake.operators.joins import fits_broadcast, skew_join
from chatterlake.operators.ordering import with_adjacent_rows
from chatterlake.sources.scratch import materialize
from chatterlake.vocabulary import PLATFORMS

DATE_PRESETS = ("All Time", "Year to Date", "Last 30 Days", "Custom")


@dataclass(frozen=True)
class FilterSelection:
    """An ad hoc (unsaved) dashboard filter. See `select_posts` for the field semantics."""

    date_preset: str = "Custom"
    start_date: date | None = None
    end_date: date | None = None
    platforms: Sequence[str] | None = None
    accounts: Sequence[str] | None = None

    def __post_init__(self):
        if self.date_preset not in DATE_PRESETS:
            raise ValueError(
                f"The date preset must be one of {', '.join(DATE_PRESETS)}, not {self.date_preset!r}."
            )

    def as_filter(self, spark: SparkSession) -> DataFrame:
        def to_string_array(values: Sequence[str] | None) -> Column:
            return F.lit(None if values is None else list(values)).cast("array<string>")

        return spark.range(1, numPartitions=1).select(
            F.col("id").alias("filter_id"),
            F.lit(self.date_preset).alias("date_preset"),
            F.lit(self.start_date).cast("date").alias("start_date"),
            F.lit(self.end_date).cast("date").alias("end_date"),
            to_string_array(self.platforms).alias("platforms"),
            to_string_array(self.accounts).alias("accounts"),
        )


def preset_start_dates(first: Column, last: Column) -> dict[str, Column]:
    """Return the start date of each preset. All presets end on the latest post date, not the current date."""
    return {
        "All Time": first,
        "Year to Date": F.trunc(last, "year"),
        "Last 30 Days": F.date_sub(last, 30),
    }


def options(posts: DataFrame) -> DataFrame:
    """Return the platform, account and date preset options for `rated_posts` output, numbered per option kind."""
    date_ranges = materialize(
        posts.groupBy("platform", "username").agg(
            F.min("date_day").alias("first"), F.max("date_day").alias("last")
        )
    )
    usernames = (
        date_ranges.selectExpr("'account' AS option_kind", "username AS option_value")
        .dropna()
        .distinct()
    )
    accounts = with_adjacent_rows(usernames, "option_kind", "option_value").selectExpr(
        *usernames.columns, "position AS option_no"
    )

    overall = date_ranges.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.collect_set("platform").alias("platforms"),
    ).dropna()
    platforms = overall.select(F.posexplode(F.array_sort("platforms"))).selectExpr(
        "'platform' AS option_kind", "col AS option_value", "pos + 1 AS option_no"
    )
    start_dates = preset_start_dates(F.col("first"), F.col("last"))
    presets = overall.select("*", F.posexplode(F.lit(list(start_dates)))).select(
        F.lit("date_preset").alias("option_kind"),
        F.col("col").alias("option_value"),
        (F.col("pos") + 1).alias("option_no"),
        switch(F.col("col"), start_dates).alias("start_date"),
        F.col("last").alias("end_date"),
    )
    return accounts.unionByName(platforms).unionByName(
        presets, allowMissingColumns=True
    )


def select_posts(
    posts: DataFrame, filters: DataFrame, max_date: Column | None = None
) -> DataFrame:
    """Apply saved filters to `rated_posts` output, returning one row per `filter_id` and matching post.

    A preset overrides any custom dates; otherwise a null date is unbounded. A null list matches every value and
    an empty list matches none. Filters are exploded by platform and account, so a post joins only to filters
    that list its account or have no account restriction. If `max_date` (the latest post date) is omitted,
    `posts` is scanned twice.
    """
    preset = F.col("date_preset")
    day = F.col("date_day")
    start_dates = preset_start_dates(
        first=day,
        last=posts.agg(F.max("date_day")).scalar() if max_date is None else max_date,
    )
    in_range = F.when(
        preset.isin(*start_dates), day >= switch(preset, start_dates)
    ).otherwise(day.between(F.coalesce("start_date", day), F.coalesce("end_date", day)))

    # Prefix account names so their join keys cannot collide with a wildcard key.
    def account_key(account: Column) -> Column:
        return F.concat(F.lit("@"), account)

    def wildcard_key(salt: Column) -> Column:
        return F.concat(F.lit("*"), salt.cast("string"))

    # Every post joins on the wildcard key. To avoid skew in a shuffle join, use one salt per shuffle partition.
    can_broadcast = fits_broadcast(filters)
    platforms = F.lit(list(PLATFORMS))
    num_salts = F.lit(
        1
        if can_broadcast
        else int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    wildcard_keys = F.transform(F.sequence(F.lit(0), num_salts - 1), wildcard_key)
    account_keys = F.coalesce(
        F.array_distinct(F.transform("accounts", account_key)), wildcard_keys
    )
    exploded_filters = (
        (F.broadcast(filters) if can_broadcast else filters)
        .withColumn(
            "platform",
            F.explode(F.array_intersect(platforms, F.coalesce("platforms", platforms))),
        )
        .withColumn("account", F.explode(account_keys))
    )
    candidates = posts.dropna(subset="username").withColumn(
        "account",
        F.explode(
            F.array(
                account_key(F.col("username")),
                wildcard_key(F.pmod(F.xxhash64("post_key"), num_salts)),
            )
        ),
    )
    return (
        skew_join(candidates, exploded_filters, ["platform", "account"])
        .filter(in_range)
        .select("filter_id", *posts.columns)
    )
