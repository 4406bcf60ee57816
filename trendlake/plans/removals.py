"""Following deletions in the raw layer.

Notifications say when an object was created or removed.  The last event of a
file, by event time and whatever the order of delivery, decides whether its
records stay in the cleansed statistics.  Regions left without files leave the
catalog.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.lake import Lake
from trendlake.plans.files import _PARTITIONED_PATH, parsed_statistics
from trendlake.sinks.partitions import create_table, drop_partitions, partition_names, point_partitions, replace_partitions
from trendlake.sources import tables
from trendlake.sources.notifications import distinct_messages, object_records


def last_events(events: DataFrame) -> DataFrame:
    """object_key, removed and event_time of each object's last event; at equal times a removal is the later one."""
    records = object_records(distinct_messages(events)).where("event_time is not null")
    removed = F.col("event_name").startswith("ObjectRemoved:").alias("removed")
    known = records.where(F.col("event_name").startswith("ObjectCreated:") | F.col("event_name").startswith("ObjectRemoved:"))
    last = known.groupBy("object_key").agg(F.max(F.struct("event_time", removed)).alias("last"))
    return last.select("object_key", "last.removed", "last.event_time")


def file_states(files: DataFrame, events: DataFrame) -> DataFrame:
    """file_path, region, removed and removed_at of each file in a region's folder; files without events stay."""
    covered = files.where(F.col("file_path").rlike(_PARTITIONED_PATH)).select("file_path", F.regexp_extract("file_path", _PARTITIONED_PATH, 1).alias("region"))
    known = covered.join(last_events(events), F.col("file_path") == F.col("object_key"), "left")
    removed = F.coalesce("removed", F.lit(False))
    return known.select("file_path", "region", removed.alias("removed"), F.when(removed, F.col("event_time")).alias("removed_at"))


def _name(region: str) -> str:
    return f"region={quote(region, safe='')}"


def listed_regions(spark: SparkSession, table: str) -> set[str]:
    """Regions that the catalog lists for ``table``."""
    return {unquote(name.split("=", 1)[1]) for name in partition_names(spark, table)}


def remove_files(spark: SparkSession, table: str, path: str, states: DataFrame) -> None:
    """Bring ``table`` (with file_path, partitioned by region) in step with ``states``.

    Only regions that hold records of removed files are written again, each
    replaced in one step; all others keep their files.  A second run finds
    nothing to remove.
    """
    gone = states.where("removed").select("file_path")
    stored = spark.table(table)
    # A few values for each region.
    hit = [r.region for r in stored.join(gone, "file_path", "left_semi").select("region").distinct().collect()]
    staying = {r.region for r in states.where("not removed").select("region").distinct().collect()}
    if hit:
        left = stored.where(F.col("region").isin(hit)).join(gone, "file_path", "left_anti")
        written = replace_partitions(spark, table, left, ["region"], path)
        emptied = {_name(region) for region in hit} - written
        point_partitions(spark, table, {name: f"{path}/empty/{name}" for name in emptied})
    drop_partitions(spark, table, {_name(region) for region in listed_regions(spark, table) - staying})


def apply_object_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed statistics file, whether it was removed and when, and whether its region stays in the catalog."""
    lake = Lake.for_run(spark, "apply_object_removals")
    lake.ensure_databases(spark)
    files, table, path = tables.stat_files(spark, folder), f"`{lake.cleansed_db}`.`statistics`", f"{lake.cleansed}/statistics"
    rows = parsed_statistics(spark, files.where(F.col("file_path").rlike(_PARTITIONED_PATH)))
    create_table(spark, table, rows.schema, ["region"], path)
    replace_partitions(spark, table, rows, ["region"], path)
    states = file_states(files, tables.object_events(spark, folder)).checkpoint()
    regions = {r.region for r in states.select("region").distinct().collect()}
    without_rows = {_name(region) for region in regions - listed_regions(spark, table)}
    point_partitions(spark, table, {name: f"{path}/empty/{name}" for name in without_rows})
    remove_files(spark, table, path, states)
    return states.withColumn("partition_listed", F.col("region").isin(listed_regions(spark, table)))
