"""Analytics query entry points that read from a directory of input tables or from a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.analytics import (
    accounts,
    audience,
    content,
    conversations,
    estimates,
    growth,
)
from chatterlake.dashboard.source import DashboardSource
from chatterlake.ingestion.staged import filter_valid_events
from chatterlake.models.source import ModelSource
from chatterlake.sources.inputs import read_input
from chatterlake.sources.warehouse import Warehouse
from chatterlake.vocabulary import INSTAGRAM, TIKTOK


def account_scorecard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return KPIs and comment sentiment for each account."""
    source = DashboardSource(spark, data_dir, warehouse)
    return accounts.build_account_scorecard(source.shown_posts, source.rated_comments)


def account_top_posts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each account's ten most liked posts, with their dominant comment sentiment."""
    source = DashboardSource(spark, data_dir, warehouse)
    return accounts.get_most_liked_posts(source.shown_posts, source.sentiment_of)


def rolling_account_sentiment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each account's daily comment sentiment over a rolling window of seven calendar days."""
    source = DashboardSource(spark, data_dir, warehouse)
    return accounts.compute_rolling_sentiment(source.shown_posts, source.rated_comments)


def negative_sentiment_spikes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect daily spikes in negative comments per account, with the top contributing post."""
    source = DashboardSource(spark, data_dir, warehouse)
    return accounts.detect_negative_spikes(source.shown_posts, source.rated_comments)


def hashtag_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate usage, likes, engagement and comment sentiment by caption hashtag."""
    source = DashboardSource(spark, data_dir, warehouse)
    return content.aggregate_by_hashtag(source.shown_posts, source.rated_comments)


def posting_time_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate post performance by posting weekday and hour."""
    return content.aggregate_by_posting_time(
        DashboardSource(spark, data_dir, warehouse, details=True).shown_posts
    )


def weekly_posting_activity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count posts, posting days and likes per calendar week, including weeks with no posts."""
    source = DashboardSource(spark, data_dir, warehouse)
    return content.aggregate_by_calendar_week(
        source.shown_posts, source.calendar.days(spark)
    )


def comment_arrival_curve(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the cumulative distribution of post-to-comment delays, to decide how long to re-scrape posts."""
    source = ModelSource(spark, data_dir, warehouse, details=True)
    return content.compute_comment_arrival_shares(source.posts, source.comments)


def instagram_format_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate Instagram posts by format (photo, video or carousel) and paid partnership, with subtotals."""
    source = DashboardSource(
        spark, data_dir, warehouse, details=True, platform=INSTAGRAM
    )
    return content.aggregate_by_instagram_format(source.shown_posts)


def sentiment_by_language(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate TikTok comment sentiment by post language and comment language."""
    source = ModelSource(spark, data_dir, warehouse, details=True, platform=TIKTOK)
    return content.aggregate_by_language(source.posts, source.rated_comments)


def rising_words(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the top ten words per week by week-over-week increase in usage."""
    return content.find_trending_words(
        DashboardSource(spark, data_dir, warehouse).shown_words
    )


def post_counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each post's views, likes and comments between consecutive scrapes."""
    valid_staged = filter_valid_events(read_input(spark, data_dir, "staged_events"))
    return growth.compute_counter_growth(
        read_input(spark, data_dir, "raw_social_events"), valid_staged
    )


def follower_growth(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each author's month-end follower count and its month-over-month change."""
    return growth.compute_monthly_followers(
        growth.extract_follower_snapshots(
            ModelSource(spark, data_dir, warehouse).events
        )
    )


def engagement_at_post_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each post's engagement rate using its author's follower count as of publish time."""
    source = ModelSource(spark, data_dir, warehouse, details=True)
    return growth.compute_engagement_at_publish(
        source.posts, growth.extract_follower_snapshots(source.events)
    )


def user_name_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of usernames to track renamed accounts."""
    return growth.build_username_history(ModelSource(spark, data_dir, warehouse).events)


def top_commenters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each account's ten most active commenters, with their sentiment counts."""
    source = DashboardSource(spark, data_dir, warehouse)
    return audience.get_top_commenters(
        audience.get_audience_comments(source.shown_posts, source.rated_comments),
        source.users,
    )


def commenter_retention(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute monthly cohort retention for each account's commenters."""
    source = DashboardSource(spark, data_dir, warehouse)
    return audience.compute_cohort_retention(
        audience.get_audience_comments(source.shown_posts, source.comments)
    )


def audience_overlap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return account pairs that share at least three commenters, with their Jaccard similarity."""
    source = DashboardSource(spark, data_dir, warehouse)
    return audience.overlap(
        audience.get_audience_comments(source.shown_posts, source.comments)
    )


def mentioned_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count comments, distinct commenters and sentiment labels per mentioned handle."""
    source = ModelSource(spark, data_dir, warehouse)
    return audience.aggregate_mentions(source.rated_comments, source.users)


def comment_thread_roots(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Resolve the thread root and depth of every comment on both platforms."""
    return conversations.resolve_threads(
        ModelSource(spark, data_dir, warehouse, details=True).comments
    )


def thread_sentiment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarize each thread's size, depth, participants and sentiment to identify contentious discussions."""
    return conversations.summarize_threads(
        ModelSource(spark, data_dir, warehouse, details=True).rated_comments
    )


def owner_response_times(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute each account's reply rate and median response time for positive, neutral and negative comments."""
    source = DashboardSource(spark, data_dir, warehouse, details=True)
    return conversations.compute_response_times(
        source.shown_posts, source.rated_comments
    )


def user_influence_rank(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score user influence with PageRank over the graph of comments and replies."""
    source = ModelSource(spark, data_dir, warehouse, details=True)
    return conversations.influence(source.posts, source.comments)


def reply_communities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect communities of commenters connected directly or transitively by mutual replies."""
    return conversations.detect_communities(
        ModelSource(spark, data_dir, warehouse, details=True).comments
    )


def approx_unique_commenters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each account's distinct commenters, per month and over all time."""
    source = DashboardSource(spark, data_dir, warehouse)
    return estimates.unique_commenters(source.shown_posts, source.comments)


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate rolling distinct commenters for each day with a 30-day lookback, using stored daily sketches."""
    if warehouse:
        return estimates.estimate_rolling_reach(
            estimates.refresh_commenter_sketches(warehouse)
        )
    sketches = estimates.daily_commenter_sketches(ModelSource(spark, data_dir).comments)
    return estimates.estimate_rolling_reach(
        Warehouse.in_scratch(spark)
        .table(estimates.DAILY_COMMENTER_SKETCHES)
        .replace(sketches)
    )


def approx_engagement_percentiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate monthly percentiles of likes, views, comments and engagement per platform."""
    return estimates.estimate_metric_percentiles(
        DashboardSource(spark, data_dir, warehouse).shown_posts
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the most frequent words per sentiment label, for vocabularies too large to count exactly."""
    return estimates.estimate_frequent_words(
        DashboardSource(spark, data_dir, warehouse).shown_words
    )
