"""Learning jobs over a lake folder: category from text, next-day views, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.operators import models
from trendlake.sources import tables


def predict_category_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted category of held-out videos from their titles, tags and descriptions."""
    stats = tables.video_stats(spark, folder, ["region", "video_id", "category_id", "title", "tags", "description"])
    return models.predict_category(stats)


def forecast_next_day_views(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of held-out videos' views on the next trending day."""
    stats = tables.video_stats(spark, folder, ["region", "video_id", "trending_date", "views", "category_id"])
    return models.forecast_next_day(stats)


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Videos grouped into engagement segments (k-means on per-view ratios)."""
    stats = tables.video_stats(spark, folder, ["region", "video_id", "views", "likes", "dislikes", "comment_count"])
    return models.engagement_segments(stats)
