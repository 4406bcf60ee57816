"""Tables for dashboards: a cube with every subtotal, rising tags, and the daily video mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import month_text, publish_instant, trending_day
from trendlake.functions.tags import tag_list
from trendlake.operators.enrich import enrich_with_regional_category

CUBE_KEYS = ["region", "category_id", "month"]


def trending_cube(stats: DataFrame) -> DataFrame:
    """Videos, video-days, views and likes by region, category and month, with all totals.

    Rows are first reduced to one per video and combination of keys, so the
    eight levels of grouping multiply those and not the statistics.  A column
    that is totalled over is null.
    """
    day = trending_day("trending_date")
    rows = stats.withColumn("day", day).where("video_id is not null and category_id is not null and day is not null")
    latest = F.struct("landed_at", "views", "likes", -F.col("category_id"))  # nulls are the smallest
    days = rows.groupBy("region", "video_id", "day").agg(F.max_by(F.struct("category_id", "views", "likes"), latest).alias("v"))
    days = days.select("region", "video_id", month_text("day").alias("month"), "v.*")
    videos = days.groupBy(*CUBE_KEYS, "video_id").agg(F.count(F.lit(1)).alias("days"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    cube = videos.cube(*CUBE_KEYS).agg(
        F.count_distinct("video_id").alias("videos"),
        F.sum("days").alias("video_days"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
    )
    return cube.where("video_days > 0").withColumn("likes_per_view", F.when(F.col("total_views") != 0, F.col("total_likes") / F.col("total_views")))


def rising_tags(stats: DataFrame, best: int = 10) -> DataFrame:
    """Per region and week, the tags that most more videos use than in the week before.

    Weeks start on Monday.  A week counts only if the region has rows in the
    week before.
    """
    day = trending_day("trending_date")
    rows = stats.where(F.col("video_id").isNotNull() & day.isNotNull())
    rows = rows.select("region", "video_id", "tags", F.date_trunc("week", day).cast("date").alias("week_start"))
    uses = rows.select("region", "week_start", "video_id", F.explode(tag_list("tags")).alias("tag")).distinct()
    counts = uses.groupBy("region", "week_start", "tag").agg(F.count(F.lit(1)).alias("videos"))
    next_week = F.date_add("week_start", 7).alias("week_start")
    before = counts.select("region", next_week, "tag", F.col("videos").alias("previous_videos"))
    covered = rows.select("region", next_week).distinct()
    grown = counts.join(covered, ["region", "week_start"], "left_semi").join(before, ["region", "week_start", "tag"], "left")
    grown = grown.withColumn("previous_videos", F.coalesce("previous_videos", F.lit(0))).withColumn("growth", F.col("videos") - F.col("previous_videos"))
    order = Window.partitionBy("region", "week_start").orderBy(F.desc("growth"), "tag")
    ranked = grown.where("growth > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("region", "week_start", "rank", "tag", "videos", "previous_videos", "growth")


MART_COUNTERS = ["views", "likes", "dislikes", "comment_count"]


def daily_video_mart(stats: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per region, video and trending day, with category title, day number and view gain.

    ``stats`` are rows with valid ids and dates.  A day's values come from its
    latest row, then the one with the largest values, so that a rerun gives the
    same table.  The windows hold one video's days in a region.
    """
    latest = F.max(F.struct("landed_at", "views", "title", "channel_title", "category_id", "publish_time", *MART_COUNTERS[1:], "trending_date")).alias("v")
    days = stats.groupBy("region", "video_id", trending_day("trending_date").alias("day")).agg(latest).select("region", "video_id", "day", "v.*")
    titled = enrich_with_regional_category(days, snapshots).select("region", "video_id", "trending_date", "category_title")
    order = Window.partitionBy("region", "video_id").orderBy("day")
    return days.join(titled, ["region", "video_id", "trending_date"], "left").select(
        "region", "video_id", F.col("day").alias("trending_date"), "title", "channel_title", "category_id", "category_title",
        publish_instant("publish_time").alias("published_at"), *MART_COUNTERS,
        F.row_number().over(order).cast("bigint").alias("day_number"),
        (F.col("views") - F.lag("views").over(order)).alias("views_gain"),
    )
