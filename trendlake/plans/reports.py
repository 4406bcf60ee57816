"""Read-only reports over a lake folder's landed tables.

Every function takes a SparkSession and the folder holding the landed tables
(``video_stats.parquet``, ``category_docs.parquet``, ...) and returns a
DataFrame.  No data rows are collected; reports that rank within groups
read back one number (the largest group size) and save their input with a
reliable checkpoint while building the plan.  Readers select only the
columns a report needs, so the Parquet scans read nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import categories as cat_ops
from trendlake.operators import enrich, sketches, tags, trending
from trendlake.operators.cleanse import DEFAULT_REGIONS, cleanse_statistics_rows
from trendlake.operators.quality import column_profile as profile_columns
from trendlake.operators.quality import integrity_rules, row_outcomes, rule_failure_summary
from trendlake.plans.jobs import analytics_rows, category_titles
from trendlake.schemas import CLEANSED_COLUMNS
from trendlake.sources import tables
from trendlake.sources.documents import document_items, region_snapshots


def _stats(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return tables.video_stats(spark, folder, list(columns) if columns else None)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.category_docs(spark, folder)


def _cleansed(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse_statistics_rows(_stats(spark, folder, *CLEANSED_COLUMNS), DEFAULT_REGIONS)


# ---------------------------------------------------------------- analytics questions


def analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed statistics of ca, gb and us with one category title per id."""
    return analytics_rows(_cleansed(spark, folder), _docs(spark, folder))


def regional_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Likes, dislikes and comments per view in each region (ratios of sums)."""
    return trending.regional_engagement(analytics(spark, folder)).orderBy("region")


def category_longevity(spark: SparkSession, folder: str) -> DataFrame:
    """Categories ranked by how many days their videos stay trending."""
    return trending.category_longevity(analytics(spark, folder))


def category_longevity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Trending longevity per category within each of all regions."""
    stats = _stats(spark, folder, "region", "video_id", "trending_date", "category_id")
    enriched = enrich.enrich_with_category(stats, category_titles(_docs(spark, folder)))
    return trending.category_longevity_by_region(enriched)


def engagement_by_category_region(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement ratios per region and category over all regions."""
    return trending.engagement_by_category_region(
        _stats(spark, folder, "region", "category_id", "video_id", "views", "likes", "dislikes", "comment_count")
    )


# ---------------------------------------------------------------- volumes and arrival


def rows_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Landed record volume and distinct videos per region."""
    return trending.rows_per_region(_stats(spark, folder, "region", "video_id"))


def daily_trending_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct videos per region and trending day."""
    return trending.daily_trending_volume(_stats(spark, folder, "region", "video_id", "trending_date"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows land more than a day after their trending day, per region."""
    return trending.late_arrival_report(_stats(spark, folder, "region", "trending_date", "landed_at"))


def missing_trending_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days without rows inside each region's covered period."""
    return trending.missing_trending_days(_stats(spark, folder, "region", "trending_date"))


# ---------------------------------------------------------------- quality


def row_quality_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with the integrity rules it fails."""
    df = _stats(spark, folder, "region", "video_id", "trending_date", "views", "category_id", "landed_at")
    return df.select(
        "region", "video_id", "trending_date", "landed_at", row_outcomes(df, integrity_rules()).alias("failed_rules")
    )


def quality_rule_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per region and integrity rule, for a dashboard."""
    df = _stats(spark, folder, "region", "video_id", "trending_date", "views", "category_id")
    return rule_failure_summary(df, integrity_rules(), by="region")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of each cleansed column."""
    return profile_columns(_cleansed(spark, folder))


def duplicate_video_days_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated video-days and exact repeated rows per region."""
    return trending.duplicate_video_days_report(_stats(spark, folder))


def reconcile_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per region in the raw, cleansed and analytics layers, and join drops."""
    raw = _stats(spark, folder, "region").groupBy("region").agg(F.count(F.lit(1)).alias("raw_rows"))
    cleansed = _cleansed(spark, folder).groupBy("region").agg(F.count(F.lit(1)).alias("cleansed_rows"))
    joined = analytics(spark, folder).groupBy("region").agg(F.count(F.lit(1)).alias("analytics_rows"))
    out = raw.join(cleansed, "region", "left").join(joined, "region", "left")
    return out.select(
        "region",
        "raw_rows",
        F.coalesce("cleansed_rows", F.lit(0)).alias("cleansed_rows"),
        F.coalesce("analytics_rows", F.lit(0)).alias("analytics_rows"),
    ).withColumn("dropped_no_category", F.col("cleansed_rows") - F.col("analytics_rows"))


# ---------------------------------------------------------------- videos


def video_trending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's trending history per region."""
    return trending.video_trending_summary(
        _stats(spark, folder, "region", "video_id", "trending_date", "views", "title", "landed_at")
    )


def trending_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive trending days per video and region."""
    return trending.trending_streaks(_stats(spark, folder, "region", "video_id", "trending_date"))


def daily_view_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Daily view gain of each video since its previous trending day."""
    return trending.daily_view_gains(_stats(spark, folder, "region", "video_id", "trending_date", "views", "landed_at"))


def top_videos_per_region_day(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten videos by views on each trending day in each region."""
    return trending.top_videos_per_day(_stats(spark, folder, "region", "video_id", "trending_date", "views", "category_id"))


def trend_rank_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily view rank of every trending video and its move since the day before."""
    return trending.trend_rank_changes(_stats(spark, folder, "region", "video_id", "trending_date", "views", "category_id"))


def category_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of the videos trending per region and day."""
    return trending.category_share_by_day(_stats(spark, folder, "region", "video_id", "trending_date", "views", "category_id"))


def rolling_7day_category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day rolling views per region and category."""
    return trending.rolling_7day_category_views(
        _stats(spark, folder, "region", "video_id", "trending_date", "views", "category_id")
    )


def views_percentiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank percentiles of per-video peak views per category."""
    return trending.views_percentiles_by_category(_stats(spark, folder, "region", "video_id", "category_id", "views"))


def approx_views_percentiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of per-video peak views per category."""
    return trending.approx_views_percentiles_by_category(_stats(spark, folder, "region", "video_id", "category_id", "views"))


def disabled_features_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of videos per category with comments or ratings switched off."""
    return trending.disabled_features_share(
        _stats(spark, folder, "region", "video_id", "category_id", "comments_disabled", "ratings_disabled")
    )


def removed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos flagged as failed or removed while trending."""
    return trending.removed_videos(
        _stats(spark, folder, "region", "video_id", "trending_date", "views", "video_error_or_removed")
    )


def title_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Videos whose title changed while trending."""
    return trending.title_changes(_stats(spark, folder, "region", "video_id", "trending_date", "title", "landed_at"))


def publish_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """UTC publish hours of trending videos per region."""
    return trending.publish_hour_profile(_stats(spark, folder, "region", "video_id", "publish_time"))


def time_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Days from publication to first trending day per region and category."""
    return trending.time_to_trend(
        _stats(spark, folder, "region", "video_id", "trending_date", "publish_time", "category_id")
    )


def cross_region_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos trending in several regions and how the trend spreads."""
    return trending.cross_region_videos(_stats(spark, folder, "region", "video_id", "trending_date"))


def region_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of regions: shared trending videos, their Jaccard share and which region led."""
    return trending.region_overlap(_stats(spark, folder, "region", "video_id", "trending_date"))


def channel_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Channels ranked per region by trending video-days and videos."""
    return trending.channel_leaderboard(
        _stats(spark, folder, "region", "video_id", "channel_title", "trending_date", "views")
    )


def channel_monthly_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's trending video-days per region and month, with the change from the month before."""
    return trending.channel_monthly_momentum(_stats(spark, folder, "region", "video_id", "channel_title", "trending_date"))


def channel_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Channels spelled several ways that differ only in case or padding."""
    return trending.channel_name_variants(_stats(spark, folder, "channel_title"))


def video_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per video with its latest attributes and when it was seen."""
    return trending.video_dimension(
        _stats(spark, folder, "video_id", "region", "title", "channel_title", "category_id", "publish_time", "views", "landed_at")
    )


# ---------------------------------------------------------------- tags and sketches


def top_tags_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty tags used by most videos in each region."""
    return tags.top_tags_per_region(_stats(spark, folder, "region", "video_id", "tags"))


def approx_frequent_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags carrying at least 0.1% of their region's tag uses."""
    return tags.frequent_tags(_stats(spark, folder, "region", "video_id", "tags"), support=0.001)


def tag_cooccurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of tags carried together by at least five videos."""
    return tags.tag_pairs(_stats(spark, folder, "region", "video_id", "tags"), min_videos=5)


def tag_topic_components(spark: SparkSession, folder: str) -> DataFrame:
    """Tags grouped into connected topics (edges: ≥ 3 shared videos)."""
    return tags.tag_components(spark, _stats(spark, folder, "region", "video_id", "tags"), min_videos=3)


def approx_distinct_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct videos per region and month from HLL sketches."""
    return sketches.approx_distinct_videos(_stats(spark, folder, "region", "video_id", "trending_date"))


# ---------------------------------------------------------------- categories


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return region_snapshots(_docs(spark, folder))


def current_regional_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The current category lookup of each region (its latest snapshot)."""
    return cat_ops.current_categories(_snapshots(spark, folder))


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of each region's category titles and flags."""
    return cat_ops.category_history(_snapshots(spark, folder))


def category_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with several titles and titles shared by several ids."""
    return cat_ops.title_conflicts(document_items(_docs(spark, folder)))


def category_drift_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos whose category id changes between trending days in a region, one row per change."""
    return trending.category_drift_videos(_stats(spark, folder, "region", "video_id", "trending_date", "category_id"))


def category_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and lookup snapshot: ids added, removed, retitled or reflagged since the previous one."""
    return cat_ops.snapshot_changes(_snapshots(spark, folder))


def unmatched_category_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics category ids that their region's own lookups never define."""
    items = document_items(_docs(spark, folder), keep=["region"])
    return enrich.unmatched_category_ids(_stats(spark, folder, "region", "category_id", "video_id"), items)


def enrich_with_regional_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's category title from its region's snapshot valid that day."""
    stats = _stats(spark, folder, "region", "video_id", "trending_date", "category_id")
    return enrich.enrich_with_regional_category(stats, _snapshots(spark, folder))


def monthly_category_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement ratios per region, trending month and category."""
    return trending.monthly_category_engagement(
        _stats(spark, folder, "region", "trending_date", "category_id", "video_id", "views", "likes", "dislikes", "comment_count")
    )


def engagement_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Videos at least three standard deviations from their region and category's likes per view."""
    return trending.engagement_outliers(
        _stats(spark, folder, "region", "video_id", "category_id", "views", "likes", "ratings_disabled")
    )


def channel_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's trending video-days per category, per region."""
    return trending.channel_category_mix(
        _stats(spark, folder, "region", "channel_title", "category_id", "video_id", "trending_date")
    )


def tag_trend_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """When each tag first and last trended per region, and for how many days and videos."""
    return tags.tag_lifecycle(_stats(spark, folder, "region", "video_id", "trending_date", "tags"))
