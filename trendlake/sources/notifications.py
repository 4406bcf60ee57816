"""Object-arrival notifications: one row per object event.

A notification message carries ``{"Records": [...]}`` with the bucket, the
form-encoded object key, its size and the event name and time.  Messages can be
delivered more than once (same id and body); the earliest delivery stands for
the message.  Every record counts, not only the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.text import decode_object_key, object_uri
from trendlake.schemas import NOTIFICATION_DDL


def distinct_messages(events: DataFrame) -> DataFrame:
    """One row per message_id with its earliest delivery time and body.

    Redeliveries collapse in a hash aggregate keyed by message id, partially
    aggregated before the shuffle, so a message delivered many times costs one
    row per map task.
    """
    return events.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by("body", "received_at").alias("body"),
    )


def parsed_records(messages: DataFrame) -> DataFrame:
    """Adds ``records``: the Records array, null when the body is not JSON or has none."""
    parsed = F.from_json("body", NOTIFICATION_DDL)
    return messages.withColumn("records", parsed["Records"])


def object_records(messages: DataFrame) -> DataFrame:
    """One row per record of every message, keys decoded, with its URI."""
    rows = parsed_records(messages).select(
        "message_id", "received_at", F.posexplode("records").alias("record_index", "r")
    )
    key = decode_object_key(F.col("r.s3.object.key"))
    return rows.select(
        "message_id",
        F.col("record_index").cast("int").alias("record_index"),
        "received_at",
        F.col("r.eventName").alias("event_name"),
        F.try_to_timestamp(F.col("r.eventTime")).alias("event_time"),
        F.col("r.s3.bucket.name").alias("bucket"),
        key.alias("object_key"),
        F.col("r.s3.object.size").alias("object_size"),
        object_uri(F.col("r.s3.bucket.name"), key).alias("uri"),
    )


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body is not JSON or has no Records array."""
    return (
        parsed_records(messages)
        .where(F.col("records").isNull())
        .select("message_id", "received_at", F.lit("no_records").alias("reason"))
    )


def created_objects(records: DataFrame) -> DataFrame:
    """Records announcing a new object (``ObjectCreated:*``)."""
    return records.where(F.col("event_name").startswith("ObjectCreated:"))
