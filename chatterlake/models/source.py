"""Data access for reports: load posts, comments and users from a warehouse or compute them from the input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.text import has_text
from chatterlake.ingestion.bronze import EVENTS
from chatterlake.models.comments import (
    COMMENT_FACTS,
    get_latest_comments,
    with_stored_sentiment,
)
from chatterlake.models.dates import DEFAULT_CALENDAR, Calendar, read_calendar
from chatterlake.models.posts import POST_FACTS, get_latest_posts
from chatterlake.models.summary import SUMMARY, build_sentiment_summary
from chatterlake.models.users import USERS, build_user_dimension
from chatterlake.scoring.lexicon import make_lexicon_scorer
from chatterlake.scoring.scores import SCORES, with_sentiment_labels
from chatterlake.sources.inputs import read_input
from chatterlake.sources.warehouse import TableSpec, Warehouse


@dataclass
class ModelSource:
    """Expose the models as lazily evaluated DataFrames.

    With a `warehouse`, models are read from its tables with no parsing or scoring. Otherwise they are computed
    from the events in `data_dir` and scored with the lexicon. Set `details` if the report needs columns that are
    not in the fact tables, such as language or parent keys; posts and comments are then built from bronze.
    Set `platform` to filter to one platform and skip parsing the other's events.
    """

    spark: SparkSession
    data_dir: str
    warehouse: Warehouse | None = None
    details: bool = False
    platform: str | None = None

    def read(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def calendar(self) -> Calendar:
        return read_calendar(self.warehouse) if self.warehouse else DEFAULT_CALENDAR

    @cached_property
    def events(self) -> DataFrame:
        return (
            self._stored(EVENTS)
            if self.warehouse
            else self._on_platform(self.read(EVENTS.name))
        )

    @cached_property
    def posts(self) -> DataFrame:
        return (
            self._stored(POST_FACTS)
            if self._use_facts
            else get_latest_posts(self.events)
        )

    @cached_property
    def users(self) -> DataFrame:
        return (
            self._stored(USERS) if self.warehouse else build_user_dimension(self.events)
        )

    @cached_property
    def comments(self) -> DataFrame:
        """Comments for reports that do not need sentiment."""
        return (
            self._stored(COMMENT_FACTS)
            if self._use_facts
            else get_latest_comments(self.events)
        )

    @cached_property
    def rated_comments(self) -> DataFrame:
        return self.with_sentiment(self.comments)

    def with_sentiment(self, comments: DataFrame) -> DataFrame:
        """Add sentiment columns to `self.comments` or a subset of it. Unscored comments get nulls."""
        if self._use_facts:
            return comments
        if self.warehouse:
            return with_stored_sentiment(comments, self._stored(SCORES))
        # Lexicon scoring is cheap, so score every row and null the scores of blank texts afterwards to avoid a join.
        scored = make_lexicon_scorer(self.read("sentiment_lexicon"))(comments)
        score = F.when(has_text("comment_text"), F.col("sentiment_score"))
        return with_sentiment_labels(scored.withColumn("sentiment_score", score))

    @cached_property
    def summary(self) -> DataFrame:
        return (
            self._stored(SUMMARY)
            if self.warehouse
            else build_sentiment_summary(self.rated_comments)
        )

    @property
    def _use_facts(self) -> bool:
        return self.warehouse is not None and not self.details

    def _stored(self, spec: TableSpec) -> DataFrame:
        return self._on_platform(self.warehouse.table(spec).read())

    def _on_platform(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("platform") == self.platform) if self.platform else df
