"""Streaming jobs over landed statistics rows.

Landed statistics arrive as Parquet files in a landing folder, in landing
order.  Every job here is a Structured Streaming query with a checkpoint:
the file source records which files it has read and stateful operators keep
their state there, so a stopped job restarts where it left off and a replayed
micro-batch never duplicates output (the file sink commits each batch once).
Jobs run with ``availableNow``: they process everything landed so far, then
stop, which suits scheduled incremental runs.  Stateful jobs take
``partitions``, the number of state partitions fixed at the query's first
start (see :func:`trendlake.streaming.state.state_partitions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.dates import day_start, trending_day, utc_date
from trendlake.operators.cleanse import DEFAULT_REGIONS
from trendlake.schemas import CLEANSED_COLUMNS, VIDEO_STATS_SCHEMA
from trendlake.streaming.state import state_partitions

STATS_COLUMNS = [f.name for f in VIDEO_STATS_SCHEMA.fields]


def statistics_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files landing in ``landing``, read as a stream."""
    reader = spark.readStream.schema(VIDEO_STATS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def load_incremental(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    regions: tuple[str, ...] | list[str] = DEFAULT_REGIONS,
) -> None:
    """Cleanse newly landed rows of ``regions`` into region-partitioned Parquet.

    Each run processes only files not processed by an earlier run and stops
    when it has caught up.  The output folder must be separate from the batch
    job's, because the streaming sink keeps its own commit log there.
    """
    rows = statistics_stream(spark, landing).where(F.col("region").isin(list(regions))).select(*CLEANSED_COLUMNS)
    q = (
        rows.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .option("compression", "snappy")
        .partitionBy("region")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def first_arrival_dedupe(spark: SparkSession, landing: str, output: str, checkpoint: str) -> None:
    """Pass on the first arrival of each (region, video_id, trending_date).

    Within one micro-batch the row with the smallest ``landed_at`` wins.  Keys
    that earlier batches emitted are read back from the output, three columns
    of it, so nothing else has to be remembered and a later arrival is never
    emitted however late it lands.  Each micro-batch writes its new keys as its
    own ``batch_id`` folder of region-partitioned Parquet; a replayed batch
    looks only at folders before its own and rewrites the same rows.
    """
    rows = statistics_stream(spark, landing).where(F.col("video_id").isNotNull())
    keys = ["region", "video_id", "trending_date"]

    def append(batch: DataFrame, batch_id: int) -> None:
        earliest = F.min_by(F.struct(*batch.columns), "landed_at").alias("row")
        firsts = batch.groupBy(*keys).agg(earliest).select("row.*")
        if batch_id > 0:
            kinds = {f.name: f.dataType.simpleString() for f in batch.schema}
            schema = ", ".join(f"{k} {kinds[k]}" for k in keys) + ", batch_id bigint"
            known = batch.sparkSession.read.schema(schema).parquet(output).where(F.col("batch_id") < batch_id).alias("known")
            same = [F.col(f"new.{k}").eqNullSafe(F.col(f"known.{k}")) for k in keys]
            firsts = firsts.alias("new").join(known, same, "left_anti")
        firsts.write.mode("overwrite").partitionBy("region").parquet(f"{output}/batch_id={batch_id}")

    q = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)


def emitted_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Every row emitted so far by :func:`first_arrival_dedupe`."""
    return spark.read.parquet(output).select(*STATS_COLUMNS)


def regional_engagement_totals(
    spark: SparkSession, landing: str, output: str, checkpoint: str, partitions: int | None = None
) -> None:
    """Keep per-region rows, views, likes and likes per view current.

    A streaming aggregation keyed by region keeps running sums in state.  Every
    micro-batch writes the complete, small result (one row per region) to its
    own ``batch`` folder, so a stop during a write leaves the totals before it
    in place and a replayed batch rewrites the same rows.
    :func:`current_regional_totals` reads the latest.
    """
    totals = statistics_stream(spark, landing).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "region",
            "rows",
            "total_views",
            "total_likes",
            F.when(F.col("total_views") != 0, F.col("total_likes") / F.col("total_views")).alias("likes_per_view"),
        )
        out.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    with state_partitions(spark, partitions):
        q = (
            totals.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start()
        )
    _run(q)


def current_regional_totals(spark: SparkSession, output: str) -> DataFrame:
    """Latest totals of each region written by :func:`regional_engagement_totals`."""
    columns = ["rows", "total_views", "total_likes", "likes_per_view"]
    latest = F.max_by(F.struct(*columns), "batch").alias("latest")
    return spark.read.parquet(output).groupBy("region").agg(latest).select("region", "latest.*")


def late_tolerant_daily_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    lateness: str = "7 days",
    partitions: int | None = None,
) -> None:
    """Rows per region and trending day, accepting rows up to ``lateness`` late.

    The trending day is the event time.  A watermark trails the latest
    trending day seen by ``lateness``; rows for days older than the watermark
    are dropped and their day's state is released, so state stays bounded by
    the lateness window.  Each micro-batch writes the counts it changed into
    its own ``batch`` folder (replays overwrite the same folder); the current
    count of a day is the one from its latest batch.
    """
    rows = statistics_stream(spark, landing).withColumn("event_time", day_start(trending_day("trending_date")))
    counts = (
        rows.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
        .groupBy("region", F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("region", utc_date(F.col("w.start")).alias("trending_date"), "rows")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch number as a partition column.
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    with state_partitions(spark, partitions):
        q = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start()
        )
    _run(q)


def current_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of each (region, day) written by :func:`late_tolerant_daily_counts`."""
    return (
        spark.read.parquet(output)
        .groupBy("region", "trending_date")
        .agg(F.max_by("rows", "batch").alias("rows"))
    )
