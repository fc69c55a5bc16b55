"""Source DataFrames for the dashboard, before any filter is applied."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.dashboard.filters import select_posts
from chatterlake.dashboard.posts import (
    POST_COLUMNS,
    join_posts,
    rated_posts,
    scored,
    shown_posts,
)
from chatterlake.dashboard.sentiment import aggregate_post_sentiment
from chatterlake.dashboard.words import with_clean_words
from chatterlake.models.source import ModelSource
from chatterlake.models.summary import build_sentiment_summary
from chatterlake.operators.joins import skew_join


class DashboardSource(ModelSource):
    """Extends `ModelSource` with the dashboard's post, comment, summary and word DataFrames."""

    @cached_property
    def rated_posts(self) -> DataFrame:
        return rated_posts(self.posts, self.users, self.calendar)

    @cached_property
    def shown_posts(self) -> DataFrame:
        return shown_posts(self.posts, self.users, self.calendar)

    @cached_property
    def shown_comments(self) -> DataFrame:
        return join_posts(scored(self.rated_comments), self.shown_posts)

    @cached_property
    def shown_summary(self) -> DataFrame:
        return join_posts(self.summary, self.shown_posts)

    @cached_property
    def shown_words(self) -> DataFrame:
        return with_clean_words(self.shown_comments, self.read("stop_words"))

    def selected_posts(self, filters: DataFrame) -> DataFrame:
        """Return the posts matching each filter. The latest post date is computed without joining to users."""
        post_date = F.col("created_date_key")
        max_date = (
            self.posts.filter(self.calendar.contains(post_date))
            .agg(F.max(post_date))
            .scalar()
        )
        return select_posts(self.rated_posts.select(*POST_COLUMNS), filters, max_date)

    def sentiment_of(self, post_keys: DataFrame) -> DataFrame:
        """Aggregate sentiment for the given posts. Without a warehouse, only their comments are scored."""
        if self.warehouse:
            return aggregate_post_sentiment(
                skew_join(self.summary, post_keys, "post_key", "left_semi")
            )
        comments = skew_join(self.comments, post_keys, "post_key", "left_semi")
        return aggregate_post_sentiment(
            build_sentiment_summary(self.with_sentiment(comments))
        )
