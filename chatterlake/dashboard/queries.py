"""Named queries that each compute a dashboard dataset from the input tables or a warehouse's gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.dashboard import performance, sentiment, words
from chatterlake.dashboard.filters import options
from chatterlake.dashboard.posts import POST_COLUMNS, join_posts
from chatterlake.dashboard.source import DashboardSource
from chatterlake.sources.warehouse import Warehouse
from chatterlake.vocabulary import SENTIMENT_STRENGTHS


def dashboard_posts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Posts in the calendar range, with author username, follower count and engagement rate."""
    return DashboardSource(spark, data_dir, warehouse).rated_posts.select(*POST_COLUMNS)


def dashboard_comments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Scored comments on the posts visible on the dashboard."""
    return DashboardSource(spark, data_dir, warehouse).shown_comments.select(
        "comment_key",
        "post_key",
        "platform",
        "comment_text",
        F.col("like_count").alias("comment_like_count"),
        "reply_count",
        "created_at",
        "sentiment_score",
        "sentiment_label",
        "sentiment_strength",
    )


def dashboard_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Daily sentiment summary for visible posts, limited to the columns the dashboard reads."""
    strength_cols = [f"{strength}_sentiment_count" for strength in SENTIMENT_STRENGTHS]
    summary = DashboardSource(spark, data_dir, warehouse).shown_summary
    return summary.drop(
        "pending_score_count", *strength_cols, "total_comment_likes", "total_replies"
    )


def filter_options(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Filter bar options: platforms, accounts and date presets with their date ranges."""
    return options(DashboardSource(spark, data_dir, warehouse).rated_posts)


def filtered_posts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Posts matching each saved filter."""
    source = DashboardSource(spark, data_dir, warehouse)
    selected_posts = source.selected_posts(source.read("dashboard_filters"))
    return selected_posts.select(
        "filter_id", "post_key", "platform", "username", "date_day", "engagement_rate"
    )


def kpi_cards(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Total views, likes and comments and the blended engagement rate for each saved filter."""
    source = DashboardSource(spark, data_dir, warehouse)
    return performance.compute_kpis(
        source.selected_posts(source.read("dashboard_filters")), ["filter_id"]
    )


def metric_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Likes, views, comments and engagement per day and platform, with each day's top post."""
    return performance.compute_daily_trend(
        DashboardSource(spark, data_dir, warehouse).shown_posts
    )


def platform_split(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Breakdown of each metric by platform, with its overall value."""
    return performance.compute_platform_shares(
        DashboardSource(spark, data_dir, warehouse).shown_posts
    )


def scatter_points(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """One point per post for the scatter plot of likes against engagement rate."""
    return performance.build_scatter_points(
        DashboardSource(spark, data_dir, warehouse).shown_posts
    )


def top_posts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Top ten posts by likes, by comments and by views, with their dominant comment sentiment."""
    source = DashboardSource(spark, data_dir, warehouse)
    return performance.rank_top_posts(source.shown_posts, source.sentiment_of)


def sentiment_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count and percentage of positive, neutral and negative comments on visible posts."""
    return sentiment.aggregate_label_totals(
        DashboardSource(spark, data_dir, warehouse).shown_summary
    )


def sentiment_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Positive, neutral and negative comment counts for visible posts, by comment date."""
    return sentiment.count_daily_labels(
        DashboardSource(spark, data_dir, warehouse).shown_summary
    )


def platform_sentiment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Mean comment sentiment score and score band per platform."""
    source = DashboardSource(spark, data_dir, warehouse)
    return sentiment.aggregate_platform_sentiment(
        source.shown_posts, source.rated_comments
    )


def post_sentiment_totals(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sentiment totals per visible post, with its most frequent daily dominant sentiment."""
    source = DashboardSource(spark, data_dir, warehouse)
    return join_posts(
        sentiment.aggregate_post_sentiment(source.summary), source.shown_posts
    )


def top_sentiment_posts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Posts with the highest positive, neutral and negative comment counts."""
    source = DashboardSource(spark, data_dir, warehouse)
    return sentiment.get_top_post_per_label(
        source.shown_posts, sentiment.aggregate_post_sentiment(source.summary)
    )


def clean_comment_text(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cleaned text of each visible comment, with stop words removed."""
    return DashboardSource(spark, data_dir, warehouse).shown_words.select(
        "comment_key",
        "sentiment_label",
        F.array_join("words", " ").alias("clean_text"),
        F.size("words").alias("word_count"),
    )


def word_frequency(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Frequency of each cleaned word in visible comments, overall and by sentiment label."""
    return words.word_counts(DashboardSource(spark, data_dir, warehouse).shown_words)


def word_cloud(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Top 100 words by frequency, overall and by sentiment label."""
    return words.build_word_cloud(word_frequency(spark, data_dir, warehouse))
