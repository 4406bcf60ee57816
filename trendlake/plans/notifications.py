"""Jobs driven by object-arrival notifications.

Notifications say which objects landed (or were removed).  These jobs turn
them into object events, report delivery delays, reconcile notified against
landed objects, and cleanse exactly the category documents that were
announced, each once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import utc_date
from trendlake.lake import Lake
from trendlake.schemas import CATEGORY_COLUMNS, NOTIFICATION_DDL
from trendlake.sinks.writers import write_table
from trendlake.sources import tables
from trendlake.sources.documents import document_items, validate_documents
from trendlake.sources.notifications import created_objects, distinct_messages, object_records, unreadable_messages

log = logging.getLogger(__name__)


def route_object_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each distinct message, keys decoded, with URIs.

    Messages without readable records are written to a report beside the
    run's raw layer.
    """
    lake = Lake.for_run(spark, "route_object_notifications")
    messages = distinct_messages(tables.object_events(spark, folder))
    unreadable_messages(messages).write.mode("overwrite").parquet(f"{lake.raw}/_reports/unreadable_notifications")
    return object_records(messages)


def notification_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Daily deliveries, messages, redeliveries and worst event-to-delivery delay.

    A delivery is a redelivery when its message was delivered earlier; the
    window is keyed by message id, so its size is the number of deliveries of
    one message.
    """
    events = tables.object_events(spark, folder)
    w = Window.partitionBy("message_id").orderBy("received_at")
    records = F.from_json("body", NOTIFICATION_DDL)["Records"]
    delays = F.transform(
        records,
        lambda r: F.unix_micros(F.col("received_at")) - F.unix_micros(F.try_to_timestamp(r["eventTime"])),
    )
    rows = events.select(
        utc_date("received_at").alias("day"),
        "message_id",
        (F.row_number().over(w) > 1).alias("redelivered"),
        F.array_max(delays).alias("max_delay_micros"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("messages"),
        F.count_if("redelivered").alias("redeliveries"),
        (F.max("max_delay_micros") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def notified_objects(events: DataFrame) -> DataFrame:
    """Created-object keys with the earliest delivery of a message naming them."""
    records = created_objects(object_records(distinct_messages(events)))
    return records.groupBy("object_key").agg(F.min("received_at").alias("first_notified_at"))


def reconcile_landed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects landed but never notified, and notified but never landed."""
    landed = (
        tables.stat_files(spark, folder, ["file_path", "landed_at"])
        .unionByName(tables.category_docs(spark, folder).select("file_path", F.col("fetched_at").alias("landed_at")))
        .groupBy(F.col("file_path").alias("object_key"))
        .agg(F.min("landed_at").alias("landed_at"))
    )
    notified = notified_objects(tables.object_events(spark, folder))
    both = landed.join(notified, "object_key", "full")
    return both.where(F.col("landed_at").isNull() | F.col("first_notified_at").isNull()).select(
        "object_key",
        F.when(F.col("first_notified_at").isNull(), "not_notified").otherwise("not_landed").alias("status"),
        "landed_at",
        "first_notified_at",
    )


def notification_latency_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and UTC landing day: how late statistics files get their first notification.

    Each landed statistics file (earliest landing per path) is matched with
    the earliest delivery of a message announcing its creation; the latency is
    that delivery time minus the landing time, in seconds (negative when the
    notification came first).  Files never notified count in
    ``unnotified_files`` and add no latency, so event-driven loads can be
    sized by how late, and how often never, their trigger comes.  Both sides
    are keyed aggregates over the object key before a single join.
    """
    return file_notification_latency(
        tables.stat_files(spark, folder, ["file_path", "landed_at"]), tables.object_events(spark, folder)
    )


def file_notification_latency(files: DataFrame, events: DataFrame) -> DataFrame:
    """Per region and landing day: files, notified and never-notified files and their latency.

    ``files`` rows: file_path, landed_at; ``events``: notification messages
    (message_id, received_at, body).
    """
    landed = files.groupBy(F.col("file_path").alias("object_key")).agg(F.min("landed_at").alias("landed_at"))
    notified = notified_objects(events)
    region = F.regexp_extract("object_key", r"(?:^|/)region=([^/]+)/", 1)
    latency = (F.unix_micros("first_notified_at") - F.unix_micros("landed_at")) / F.lit(1_000_000.0)
    rows = landed.join(notified, "object_key", "left").select(
        F.when(region != "", region).alias("region"),
        utc_date("landed_at").alias("day"),
        F.col("first_notified_at").isNotNull().alias("notified"),
        latency.alias("latency_seconds"),
    )
    return rows.groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("notified").alias("notified_files"),
        F.count_if(~F.col("notified")).alias("unnotified_files"),
        F.avg("latency_seconds").alias("avg_latency_seconds"),
        F.max("latency_seconds").alias("max_latency_seconds"),
        F.count_if(F.col("latency_seconds") > 3600).alias("notified_after_hour"),
    )


def announced_documents(events: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(found documents keyed by object_key, missing keys, failed documents).

    Keys of created ``*.json`` objects are de-duplicated first, so an object
    named by several records or redelivered messages is handled once.
    """
    records = created_objects(object_records(distinct_messages(events))).where(F.col("object_key").endswith(".json"))
    keys = records.groupBy("object_key").agg(F.min_by("bucket", "received_at").alias("bucket"))
    found = keys.join(docs, keys["object_key"] == docs["file_path"], "inner").select("object_key", "bucket", "body")
    missing = keys.join(docs, keys["object_key"] == docs["file_path"], "left_anti").select("bucket", "object_key")
    checked = validate_documents(found, path_col="object_key")
    failed = checked.where(F.col("status") != "ok").select("bucket", "object_key", F.col("status").alias("reason"))
    return found, missing, failed


def cleanse_notified_documents(
    spark: SparkSession, events: DataFrame, docs: DataFrame, path: str, database: str, table: str, mode: str = "append"
) -> dict:
    """Handle one batch of notifications: cleanse each announced document once.

    Writes the items to the cleansed category table (with ``object_key``
    first), logs bucket and key of every failed or missing object without
    stopping the others, and returns a status report listing the files
    written.
    """
    found, missing, failed = announced_documents(events, docs)
    items = document_items(found, keep=["object_key"], path_col="object_key").select("object_key", *CATEGORY_COLUMNS)
    name = write_table(spark, items, path, database, table, mode=mode)
    report_root = f"{path}_reports"
    failed = failed.checkpoint()
    failed.write.mode("append").parquet(f"{report_root}/failed")
    missing.write.mode("append").parquet(f"{report_root}/missing")
    for r in failed.toLocalIterator():  # this batch's failures, one partition at a time
        log.warning("object %s/%s failed: %s", r.bucket, r.object_key, r.reason)
    files = spark.read.parquet(path).select(F.input_file_name().alias("f")).distinct()
    return {"statusCode": 200, "table": name, "files": files}


def cleanse_on_notification(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse exactly the category documents announced by created-object notifications."""
    lake = Lake.for_run(spark, "cleanse_on_notification")
    lake.ensure_databases(spark)
    report = cleanse_notified_documents(
        spark,
        tables.object_events(spark, folder),
        tables.category_docs(spark, folder),
        f"{lake.cleansed}/categories_by_object",
        lake.cleansed_db,
        "categories_by_object",
        mode="overwrite",
    )
    return spark.table(report["table"])
