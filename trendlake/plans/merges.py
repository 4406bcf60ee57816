"""Merging loads into current-state tables.

A current table holds one row per key.  Each load is merged in landing
order: rows with new keys are inserted and stored rows are replaced by newer
ones.  Only the partitions a load touches are rewritten, each in one step of the
catalog.  Applying a load twice leaves the same state.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.dates import trending_day, utc_date
from trendlake.lake import Lake, new_run_folder, work_root
from trendlake.operators.categories import current_categories, merge_history, merge_snapshot
from trendlake.sinks.partitions import create_table, replace_partitions
from trendlake.sinks.writers import write_partitioned
from trendlake.sources import tables
from trendlake.sources.documents import region_snapshots

STATISTICS_KEY = ["region", "video_id", "trending_date"]


def newest_first() -> Column:
    """Latest landed_at, then largest views (null lowest)."""
    return F.struct(F.col("landed_at"), F.col("views").isNotNull().cast("int"), F.coalesce("views", F.lit(0)))


def merge_latest(current: DataFrame, incoming: DataFrame, key: list[str] = STATISTICS_KEY) -> DataFrame:
    """One row per key: the newest of the stored and incoming rows.

    A keyed aggregate with ``max_by`` over (landed_at, views), combined on the
    map side, so a key repeated in many rows costs one row per task.
    """
    cols = current.columns
    both = current.unionByName(incoming.select(*cols))
    return both.groupBy(*key).agg(F.max_by(F.struct(*cols), newest_first()).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in cols]
    )


def merge_repeated(
    current: DataFrame, incoming: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], key: list[str] = STATISTICS_KEY
) -> tuple[DataFrame, DataFrame]:
    """The stored rows that a load leaves alone, and the rows that it adds or changes.

    ``merge`` makes one row of all rows of a key.  It gets only the keys with
    several rows.  These are found by a shuffle of the keys alone, and their list
    is stored, so that Spark knows its size: whole rows are shuffled only
    where the list is too long to be sent to every task.  ``current`` holds each
    key once.
    """
    spark = current.sparkSession
    path = f"{new_run_folder(spark, 'merges')}/repeated_keys"
    keys = current.select(*key).unionByName(incoming.select(*key))
    repeated = keys.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(*key)
    repeated.write.parquet(path)
    repeated = spark.read.schema(repeated.schema).parquet(path)

    def rows(df: DataFrame, how: str) -> DataFrame:
        return df.join(repeated, reduce(and_, (df[k].eqNullSafe(repeated[k]) for k in key)), how)

    merged = merge(rows(current, "left_semi"), rows(incoming, "left_semi"))
    return rows(current, "left_anti"), rows(incoming, "left_anti").unionByName(merged)


# The current statistics table is partitioned by region and trending month
# (yyyyMM as a number, 0 for dates that do not parse).  The month is a
# function of the key, so a key always lives in one partition.
CURRENT_PARTITIONS = ["region", "trending_month"]


def with_trending_month(df: DataFrame) -> DataFrame:
    month = F.date_format(trending_day("trending_date"), "yyyyMM").cast("int")
    return df.withColumn("trending_month", F.coalesce(month, F.lit(0)))


def held_partitions(incoming: DataFrame) -> Column:
    """Condition that picks the stored partitions which ``incoming`` rows belong to."""
    # One row per region and trending month of the load: a short list.
    touched = incoming.groupBy("region").agg(F.collect_set("trending_month").alias("months")).collect()
    return reduce(or_, (F.col("region").eqNullSafe(r.region) & F.col("trending_month").isin(r.months) for r in touched), F.lit(False))


def apply_load(spark: SparkSession, table: str, path: str, load: DataFrame, key: list[str] = STATISTICS_KEY) -> None:
    """Merge one load into the current table ``table``, whose files lie below ``path``.

    Only the (region, month) partitions holding incoming keys are read and
    replaced, so a load of recent days costs what it touches, not the table.
    A stop leaves each partition as it was before or after the load, and
    applying the load again completes it.
    """
    incoming = with_trending_month(load)
    create_table(spark, table, incoming.schema, CURRENT_PARTITIONS, path)
    current = spark.table(table).where(held_partitions(incoming)).select(*incoming.columns)
    kept, changed = merge_repeated(current, incoming, lambda old, new: merge_latest(old, new, key), key)
    replace_partitions(spark, table, changed, CURRENT_PARTITIONS, path, kept)


def by_landing_month(spark: SparkSession, stats: DataFrame) -> tuple[DataFrame, list[int]]:
    """``stats`` written once by landing month (yyyyMM), so a load reads its own rows only; and the months in order.

    Each task writes the rows that it reads, without a shuffle: rows are stored
    about as they landed, so a task holds few months.
    """
    path = f"{new_run_folder(spark, 'loads')}/by_month"
    month = F.date_format(utc_date("landed_at"), "yyyyMM").cast("int")
    stats.withColumn("landing_month", month).write.partitionBy("landing_month").parquet(path)
    schema = T.StructType([*stats.schema, T.StructField("landing_month", T.IntegerType())])
    loads = spark.read.schema(schema).parquet(path)
    return loads, sorted(r[0] for r in loads.select("landing_month").distinct().collect())


def upsert_daily_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed statistics, month of landing by month, into a current table.

    Rows with a null video id are not keyed and are left out.  The last
    month is applied twice to show that a repeated load changes nothing.
    """
    lake = Lake.for_run(spark, "upsert_daily_statistics")
    lake.ensure_databases(spark)
    table, path = f"`{lake.cleansed_db}`.`current_statistics`", f"{lake.cleansed}/current_statistics"
    stats = tables.video_stats(spark, folder).where(F.col("video_id").isNotNull())
    loads, months = by_landing_month(spark, stats)
    for m in months + months[-1:]:
        apply_load(spark, table, path, loads.where(F.col("landing_month") == m).drop("landing_month"))
    return spark.table(table).select(*stats.columns)


def _snapshot_waves(spark: SparkSession, folder: str) -> tuple[DataFrame, list]:
    """Snapshots numbered per region in fetch order, and the merge steps to run.

    Step ``n`` holds every region's ``n``-th snapshot, so each step brings at
    most one newer snapshot per region, in order.  The number of steps is the
    largest number of snapshots of one region: a short list read back.
    """
    snaps = region_snapshots(tables.category_docs(spark, folder))
    times = snaps.select("region", "fetched_at").distinct()
    step = times.withColumn("step", F.row_number().over(Window.partitionBy("region").orderBy("fetched_at")))
    numbered = snaps.join(step, ["region", "fetched_at"])
    steps = sorted(r[0] for r in step.select("step").distinct().collect())
    return numbered, steps


def current_regional_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Merge lookup snapshots in fetch order into the current per-region category table.

    Each step's snapshot of a region replaces that region's entries (update,
    insert and delete); the last step is applied twice to show the merge is
    idempotent.
    """
    work_root(spark)
    snaps, steps = _snapshot_waves(spark, folder)
    current = snaps.select("region", "category_id", "title", "assignable", "fetched_at").limit(0)
    for step in steps + steps[-1:]:
        wave = current_categories(snaps.where(F.col("step") == step))
        current = merge_snapshot(current, wave).checkpoint()
    path = f"{Lake.for_run(spark, 'current_regional_categories').cleansed}/current_categories"
    write_partitioned(current, path, ["region"], mode="overwrite")
    return spark.read.parquet(path).select("region", "category_id", "title", "assignable", "fetched_at")


def category_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge lookup snapshots in fetch order into a dated history of titles and flags."""
    work_root(spark)
    snaps, steps = _snapshot_waves(spark, folder)
    history = snaps.select(
        "region", "category_id", "title", "assignable",
        F.col("fetched_at").alias("valid_from"), F.col("fetched_at").alias("valid_to"),
    ).limit(0)
    ordered = snaps.select("region", "category_id", "title", "assignable", "fetched_at", "step")
    for step in steps + steps[-1:]:
        wave = ordered.where(F.col("step") == step).drop("step")
        history = merge_history(history, wave).checkpoint()
    path = f"{Lake.for_run(spark, 'category_history').cleansed}/category_history"
    write_partitioned(history, path, ["region"], mode="overwrite")
    return spark.read.parquet(path).select("region", "category_id", "title", "assignable", "valid_from", "valid_to")


def video_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the statistics, month of landing by month, into the video dimension.

    The stored state per video (latest-row key, first and last seen, set of
    regions) merges associatively, so each load updates videos seen again and
    inserts new ones; the last month is applied twice to show idempotence.
    """
    from trendlake.operators.trending import dimension_rows, merge_video_summaries, video_summaries

    work_root(spark)
    stats = tables.video_stats(spark, folder).where(F.col("video_id").isNotNull())
    loads, months = by_landing_month(spark, stats)
    state = video_summaries(stats.limit(0))
    for m in months + months[-1:]:
        state = merge_video_summaries(state, video_summaries(loads.where(F.col("landing_month") == m).drop("landing_month"))).checkpoint()
    path = f"{Lake.for_run(spark, 'video_dimension').cleansed}/video_dimension"
    dimension_rows(state).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
