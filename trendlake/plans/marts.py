"""Jobs that store tables for dashboards, lookups and joins, and keep profiles of them.

Each function creates a fresh lake under the session's shared folder, stores
the table there, registers it and returns its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import trending_day
from trendlake.lake import Lake
from trendlake.operators import marts
from trendlake.operators.cleanse import cleanse_statistics_rows
from trendlake.operators.profiles import load_profiles, merged_profiles
from trendlake.operators.quality import integrity_rules, row_outcomes
from trendlake.operators.ranking import rank_within_groups
from trendlake.sinks.partitions import create_table, replace_partitions
from trendlake.sinks.writers import write_table
from trendlake.sources import tables
from trendlake.sources.documents import region_snapshots
from trendlake.sources.fields import item_fields, write_fields_table


def _new_lake(spark: SparkSession, name: str) -> Lake:
    lake = Lake.for_run(spark, name)
    lake.ensure_databases(spark)
    return lake


def trending_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Trending videos and engagement by region, category and month, with every subtotal."""
    columns = ["region", "video_id", "trending_date", "category_id", "views", "likes", "landed_at"]
    return marts.trending_cube(tables.video_stats(spark, folder, columns))


def rising_tags_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tags per region and week whose use grew most since the week before."""
    return marts.rising_tags(tables.video_stats(spark, folder, ["region", "video_id", "trending_date", "tags"]))


def build_daily_video_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Store one typed row per region, video and trending day; rows without a usable id or date are quarantined."""
    lake = _new_lake(spark, "build_daily_video_mart")
    needed = [r for r in integrity_rules() if r.name in ("id_valid", "date_valid")]
    stats = tables.video_stats(spark, folder)
    checked = stats.withColumn("failed_rules", row_outcomes(stats, needed))
    checked.where(F.size("failed_rules") > 0).write.parquet(f"{lake.raw}/_quarantine/video_stats")
    usable = checked.where(F.size("failed_rules") == 0)
    rows = marts.daily_video_mart(usable, region_snapshots(tables.category_docs(spark, folder)))
    name = write_table(spark, rows, f"{lake.analytics}/daily_videos", lake.analytics_db, "daily_videos", partition_by=["region"])
    return spark.table(name).select(rows.columns)


def flatten_category_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the category items, and a table with a column for each."""
    lake = _new_lake(spark, "flatten_category_fields")
    fields = item_fields(tables.category_docs(spark, folder))
    write_fields_table(spark, fields, f"{lake.cleansed}/category_fields", lake.cleansed_db, "category_fields")
    return fields


def store_profiles(spark: SparkSession, stats: DataFrame, table: str, path: str) -> None:
    """Add the profiles of the loads in ``stats`` to ``table``; a load stored before is replaced."""
    profiles = load_profiles(stats)
    create_table(spark, table, profiles.schema, ["load"], path)
    replace_partitions(spark, table, profiles, ["load"], path)


def running_column_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile of each counter column per region, merged from one stored profile per load."""
    lake = _new_lake(spark, "running_column_profiles")
    table = f"`{lake.cleansed_db}`.`column_profiles`"
    store_profiles(spark, tables.video_stats(spark, folder), table, f"{lake.cleansed}/column_profiles")
    return merged_profiles(spark.table(table))


SLICES = 4


def _slice(rank: str, rows: Column) -> Column:
    """Which of ``SLICES`` equal parts of ``rows`` rows a rank lies in, from 0."""
    return F.floor((F.col(rank) - 1) * SLICES / rows).cast("int")


def clustered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``part``, 1 to 16 per region, of equal size.

    A region is cut into four ranges of video ids, and each of these into four
    ranges of days, so a video or a day lies in about a quarter of the parts.
    """
    size = lambda df, *keys: df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    columns = rows.columns
    ranked = rank_within_groups(rows, ["region"], [F.col("video_id"), trending_day("trending_date"), F.xxhash64(*columns)], "_rank")
    cut = ranked.join(size(rows, "region"), "region").select(*columns, _slice("_rank", F.col("_rows")).alias("_videos"))
    ranked = rank_within_groups(cut, ["region", "_videos"], [trending_day("trending_date"), F.col("video_id"), F.xxhash64(*columns)], "_rank")
    sizes = size(cut, "region", "_videos")
    part = F.col("_videos") * SLICES + _slice("_rank", F.col("_rows")) + 1
    return ranked.join(sizes, ["region", "_videos"]).select(*columns, part.alias("part"))


def cluster_region_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleansed statistics in parts by video and day; returns the limits of each part."""
    lake = _new_lake(spark, "cluster_region_files")
    rows = clustered(cleanse_statistics_rows(tables.video_stats(spark, folder)))
    name = write_table(
        spark, rows, f"{lake.cleansed}/clustered_statistics", lake.cleansed_db, "clustered_statistics", partition_by=["region", "part"]
    )
    day = trending_day("trending_date")
    return spark.table(name).groupBy("region", "part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("video_id").alias("min_video_id"), F.max("video_id").alias("max_video_id"),
        F.min(day).alias("min_date"), F.max(day).alias("max_date"),
    )


BUCKETS = 16


def write_bucketed(rows: DataFrame, path: str, table: str, buckets: int = BUCKETS) -> None:
    """Store ``rows`` grouped by video, so joins and totals per video read each group where it lies."""
    spread = rows.repartition(buckets, "video_id")
    spread.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, "video_id").sortBy("video_id").saveAsTable(table)


def bucket_statistics_by_video(spark: SparkSession, folder: str) -> DataFrame:
    """All statistics from a table of 16 buckets by video, with the bucket that holds each row."""
    lake = _new_lake(spark, "bucket_statistics_by_video")
    table = f"{lake.cleansed_db}.statistics_by_video"
    write_bucketed(tables.video_stats(spark, folder), f"{lake.cleansed}/statistics_by_video", table)
    bucket = F.regexp_extract("_metadata.file_name", r"_([0-9]{5})\.", 1).cast("int")
    return spark.table(table).select("*", bucket.alias("bucket"))
