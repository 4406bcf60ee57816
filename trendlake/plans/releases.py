"""Releases of the current statistics table.

A release is a catalog table of its own whose partitions point to folders that
never change.  It shares the folders of all partitions that its load left alone
with the release before, so keeping every release costs only what changed.
Readers use a view.  Publishing writes the folders, then the release's table,
turns the view to it, and enters it in the list of finished releases last.  A
stop at any moment leaves readers with a whole release, and the next run makes
the one that isn't in the list again.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.lake import Lake
from trendlake.plans.merges import CURRENT_PARTITIONS, STATISTICS_KEY, by_landing_month, held_partitions, merge_repeated, newest_first, with_trending_month
from trendlake.sinks.partitions import create_table, in_partitions, point_partitions, replace_partitions, write_partitions
from trendlake.sources import tables

VIEW = "statistics"
SUMMARY = "release string, region string, rows bigint, videos bigint, total_views bigint, new_rows bigint, replaced_rows bigint"
_LIST_SCHEMA = "partition string, folder string, release string"


def release_table(lake: Lake, release: str) -> str:
    """Catalog name of a release such as ``2020-03``."""
    if not re.fullmatch(r"[0-9A-Za-z-]+", release):
        raise ValueError(f"a release is named by letters, digits and hyphens, not {release!r}")
    return f"`{lake.cleansed_db}`.`{VIEW}_{release.replace('-', '_')}`"


def _release_list(spark: SparkSession, lake: Lake) -> str:
    """The table that lists each finished release's partitions and their folders."""
    name = f"`{lake.cleansed_db}`.`{VIEW}_releases`"
    create_table(spark, name, spark.createDataFrame([], _LIST_SCHEMA).schema, ["release"], f"{lake.cleansed}/{VIEW}_releases")
    return name


def releases(spark: SparkSession, lake: Lake) -> list[str]:
    """Names of the finished releases, oldest first."""
    return sorted(r[0] for r in spark.table(_release_list(spark, lake)).select("release").distinct().collect())


def switch_release(spark: SparkSession, lake: Lake, release: str) -> None:
    """Let readers of the view see ``release``, a finished one, from now on."""
    if release not in releases(spark, lake):
        raise ValueError(f"{release!r} is no finished release")
    _turn_view(spark, lake, release)


def _turn_view(spark: SparkSession, lake: Lake, release: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW `{lake.cleansed_db}`.`{VIEW}` AS SELECT * FROM {release_table(lake, release)}")


def merge_release(stored: DataFrame, load: DataFrame) -> DataFrame:
    """One row per key, the newest, with the releases that first and last brought rows of the key."""
    columns = [c for c in load.columns if c not in ("first_release", "last_release")]
    both = stored.unionByName(load)
    newest = F.max_by(F.struct(*columns), newest_first()).alias("row")
    merged = both.groupBy(*STATISTICS_KEY).agg(newest, F.min("first_release").alias("first_release"), F.max("last_release").alias("last_release"))
    return merged.select("row.*", "first_release", "last_release")


def publish_release(spark: SparkSession, lake: Lake, release: str, load: DataFrame) -> None:
    """Merge ``load`` into the newest release and publish the result as ``release``.

    Releases are named so that later ones sort last.  A finished release never
    changes: publishing it again does nothing.  One that a stop left unfinished
    is made anew.
    """
    finished = releases(spark, lake)
    if release in finished:
        return
    if finished and release < finished[-1]:
        raise ValueError(f"release {release!r} would come before {finished[-1]!r}")
    incoming = with_trending_month(load).withColumns({"first_release": F.lit(release), "last_release": F.lit(release)})
    table, path, listed = release_table(lake, release), f"{lake.cleansed}/{VIEW}", _release_list(spark, lake)
    stored = incoming.limit(0)
    places = {}
    if finished:
        stored = spark.table(release_table(lake, finished[-1])).where(held_partitions(incoming)).select(*stored.columns)
        # One row per partition, as many as the catalog itself holds.
        places = {r.partition: r.folder for r in spark.table(listed).where(F.col("release") == finished[-1]).collect()}
    kept, changed = merge_repeated(stored, incoming, merge_release)
    create_table(spark, table, incoming.schema, CURRENT_PARTITIONS, path)
    places |= write_partitions(spark, table, changed, CURRENT_PARTITIONS, path, kept)
    point_partitions(spark, table, places)
    _turn_view(spark, lake, release)
    entries = spark.createDataFrame([(*place, release) for place in places.items()], _LIST_SCHEMA)
    replace_partitions(spark, listed, entries, ["release"], f"{lake.cleansed}/{VIEW}_releases")


def release_summary(spark: SparkSession, lake: Lake, *names: str) -> DataFrame:
    """Rows, videos and views of each region in finished releases, and the keys that each added and replaced.

    Releases share the folders of the partitions that a load left alone.  Each
    folder is read for the first of the releases that has it, and its totals
    count in all of them until another folder takes its place.  Videos can lie in
    several partitions, but a release keeps all keys of those before it: the
    last one tells since when it has each video.
    """
    names = sorted(names)
    listed = spark.table(_release_list(spark, lake)).where(F.col("release").isin(names))
    # One row per folder: its partition and the first release that has it.
    folders = listed.groupBy("partition", "folder").agg(F.min("release").alias("since")).collect()
    totals = []
    for name in names:
        own = in_partitions(CURRENT_PARTITIONS, [f.partition for f in folders if f.since == name])
        brought, added = F.col("last_release") == name, F.col("first_release") == name
        totals.append(spark.table(release_table(lake, name)).where(own).groupBy(*CURRENT_PARTITIONS).agg(
            F.lit(name).alias("since"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("views").alias("total_views"),
            F.count_if(added).alias("new_rows"),
            F.count_if(brought & ~added).alias("replaced_rows"),
        ))
    replaced = F.lead("since").over(Window.partitionBy(*CURRENT_PARTITIONS).orderBy("since"))
    parts = reduce(DataFrame.unionByName, totals).withColumns({"until": replaced, "videos": F.lit(0)})
    seen = spark.table(release_table(lake, names[-1])).where(F.col("video_id").isNotNull())
    videos = seen.groupBy("region", "video_id").agg(F.min("first_release").alias("since")).groupBy("region", "since").agg(F.count(F.lit(1)).alias("videos"))
    held = lambda name: (name >= F.col("since")) & (F.col("until").isNull() | (name < F.col("until")))
    own = F.col("release") == F.col("since")
    return (
        parts.unionByName(videos, allowMissingColumns=True)
        .withColumn("release", F.explode(F.filter(F.array(*map(F.lit, names)), held)))
        .groupBy("release", "region")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("videos").alias("videos"),
            F.sum("total_views").alias("total_views"),
            F.sum(F.when(own, F.col("new_rows")).otherwise(0)).alias("new_rows"),
            F.sum(F.when(own, F.col("replaced_rows")).otherwise(0)).alias("replaced_rows"),
        )
    )


def publish_statistics_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current statistics month of landing by month; what each release holds and changed per region."""
    lake = Lake.for_run(spark, "publish_statistics_releases")
    lake.ensure_databases(spark)
    stats = tables.video_stats(spark, folder).where(F.col("video_id").isNotNull())
    loads, months = by_landing_month(spark, stats)
    for month in months:
        load = loads.where(F.col("landing_month") == month).drop("landing_month")
        publish_release(spark, lake, f"{month // 100}-{month % 100:02}", load)
    finished = releases(spark, lake)
    return release_summary(spark, lake, *finished) if finished else spark.createDataFrame([], SUMMARY)
