"""Build dashboard datasets from the gold tables: all datasets for every saved filter, or one for an ad hoc selection."""

from collections.abc import Callable, Mapping
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.dashboard import performance, sentiment, words
from chatterlake.dashboard.filters import FilterSelection
from chatterlake.dashboard.posts import join_posts, scored
from chatterlake.dashboard.source import DashboardSource
from chatterlake.functions.sentiment import LABEL_COUNT_COLUMNS, sum_columns
from chatterlake.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_few_rows,
    skew_join,
)
from chatterlake.session import run_concurrently
from chatterlake.sources.scratch import materialize, materialize_measuring
from chatterlake.sources.table import Table
from chatterlake.sources.warehouse import Warehouse

_GROUP_KEYS = ("filter_id",)


class _FilteredData:
    """Data matching a set of filters. A comment matches when its post does, regardless of the comment's date.

    Intermediate results shared by several datasets are materialized on first access.
    """

    def __init__(self, warehouse: Warehouse, filters: DataFrame, stop_words: DataFrame):
        self.gold = DashboardSource(warehouse.spark, warehouse.location, warehouse)
        selected_posts, counts = materialize_measuring(
            self.gold.selected_posts(filters), F.count("*").alias("posts")
        )
        self.posts = selected_posts
        self._count = counts["posts"]
        self._stop_words = stop_words

    @property
    def memberships(self) -> DataFrame:
        return broadcast_if_few_rows(
            self.posts.select("post_key", *_GROUP_KEYS), self._count
        )

    @cached_property
    def daily_counts(self) -> DataFrame:
        summary = join_posts(self.gold.summary, self.memberships, _GROUP_KEYS)
        return materialize(
            summary.groupBy(*_GROUP_KEYS, "comment_date").agg(
                *sum_columns(["scored_comments", *LABEL_COUNT_COLUMNS])
            )
        )

    @property
    def word_counts(self) -> DataFrame:
        """Word counts per filter, pre-aggregated by post to avoid processing each comment once per filter."""
        comments = scored(self.gold.comments)
        if self._count <= MAX_BROADCAST_KEYS:
            comments = skew_join(comments, self.memberships, "post_key", "left_semi")
        post_word_counts = words.word_counts(
            words.with_clean_words(comments, self._stop_words), ["post_key"]
        )
        count_aggs = sum_columns(["total_count", *LABEL_COUNT_COLUMNS])
        return (
            join_posts(post_word_counts, self.memberships, _GROUP_KEYS)
            .groupBy(*_GROUP_KEYS, "word")
            .agg(*count_aggs)
        )


DATASETS: Mapping[str, Callable[[_FilteredData], DataFrame]] = {
    "word_cloud": lambda data: words.build_word_cloud(data.word_counts, _GROUP_KEYS),
    "kpi_cards": lambda data: performance.compute_kpis(data.posts, _GROUP_KEYS),
    "metric_trend": lambda data: performance.compute_daily_trend(
        data.posts, _GROUP_KEYS
    ),
    "platform_split": lambda data: performance.compute_platform_shares(
        data.posts, _GROUP_KEYS
    ),
    "scatter_points": lambda data: performance.build_scatter_points(
        data.posts, _GROUP_KEYS
    ),
    "top_posts": lambda data: performance.rank_top_posts(
        data.posts, data.gold.sentiment_of, _GROUP_KEYS
    ),
    "sentiment_totals": lambda data: sentiment.aggregate_label_totals(
        data.daily_counts, _GROUP_KEYS
    ),
    "sentiment_trend": lambda data: sentiment.count_daily_labels(
        data.daily_counts, _GROUP_KEYS
    ),
    "platform_sentiment": lambda data: sentiment.aggregate_platform_sentiment(
        data.posts, data.gold.comments, _GROUP_KEYS
    ),
    "top_sentiment_posts": lambda data: sentiment.get_top_post_per_label(
        data.posts, data.gold.sentiment_of(data.memberships), _GROUP_KEYS
    ),
}


def refresh_dashboard(
    warehouse: Warehouse, filters: DataFrame, stop_words: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Compute each dataset for all filters in one job and overwrite `<output>/<dataset>`, partitioned by `filter_id`."""
    data = _FilteredData(warehouse, filters, stop_words)
    writes = [
        partial(
            Table(
                warehouse.spark, f"{output}/{name}", partition_by=_GROUP_KEYS
            ).replace,
            build_dataset(data),
        )
        for name, build_dataset in DATASETS.items()
    ]
    return dict(zip(DATASETS, run_concurrently(warehouse.spark, *writes)))


def compute_report(
    warehouse: Warehouse, name: str, selection: FilterSelection, stop_words: DataFrame
) -> DataFrame:
    """Compute one of the `DATASETS` for `selection` as if it were a saved filter, without modifying any tables."""
    if name not in DATASETS:
        raise ValueError(
            f"The report must be one of {', '.join(DATASETS)}, not {name!r}."
        )
    return DATASETS[name](
        _FilteredData(warehouse, selection.as_filter(warehouse.spark), stop_words)
    ).drop(*_GROUP_KEYS)


def count_dataset_rows(
    datasets: Mapping[str, DataFrame], filters: DataFrame
) -> DataFrame:
    """Return the row count for each dataset and filter, including zero counts."""
    dataset_rows = [
        df.selectExpr(*_GROUP_KEYS, f"'{name}' AS dataset", "1 AS size")
        for name, df in datasets.items()
    ]
    zero_counts = filters.select(
        *_GROUP_KEYS,
        F.explode(F.lit(list(datasets))).alias("dataset"),
        F.lit(0).alias("size"),
    )
    combined = reduce(DataFrame.unionByName, dataset_rows, zero_counts)
    return combined.groupBy(*_GROUP_KEYS, "dataset").agg(
        F.sum("size").alias("row_count")
    )
