"""Routing object notifications as they are delivered.

Notification messages land as Parquet files (message_id, received_at, body)
in delivery order.  A redelivered message is recognised by its id through
keyed state that survives restarts, so each message is routed once, with its
earliest delivery.  Every micro-batch writes its object events and its
unreadable messages into its own ``batch_id`` folders, overwriting them, so a
replayed batch does not repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.sources.notifications import created_objects, object_records, unreadable_messages
from trendlake.streaming.state import first_arrivals, state_partitions

EVENT_SCHEMA = "message_id string, received_at timestamp, body string"


def route_notifications(
    spark: SparkSession, landing: str, output: str, checkpoint: str, partitions: int | None = None
) -> None:
    """Object events of every newly delivered message, each message once."""
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(landing)
    messages = first_arrivals(events, ["message_id"], "received_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        object_records(batch).write.mode("overwrite").parquet(f"{output}/records/batch_id={batch_id}")
        unreadable_messages(batch).write.mode("overwrite").parquet(f"{output}/unreadable/batch_id={batch_id}")

    with state_partitions(spark, partitions):
        q = (
            messages.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(handle)
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def routed_records(spark: SparkSession, output: str) -> DataFrame:
    """All object events routed so far."""
    return spark.read.parquet(f"{output}/records").drop("batch_id")


FILE_SCHEMA = "file_path string, landed_at timestamp"


def alert_unnotified_files(
    spark: SparkSession, landed: str, events: str, output: str, checkpoint: str, allowed: str = "24 hours", partitions: int | None = None
) -> None:
    """Report each landed file that no notification follows within the ``allowed`` time, once.

    ``landed`` receives rows of landed files (file_path, landed_at), ``events``
    notification messages, both about in the order of their times.  The streams
    meet in an outer join: a file waits in its state until both streams have
    passed its due time, and is reported then if no message named it.  A quiet
    stream holds reports back; :func:`pass_time` moves it on.
    """
    files = spark.readStream.schema(FILE_SCHEMA).parquet(landed).withWatermark("landed_at", "0 seconds")
    messages = spark.readStream.schema(EVENT_SCHEMA).parquet(events).withWatermark("received_at", "0 seconds")
    named = created_objects(object_records(messages)).select("object_key", "received_at")
    due = F.col("landed_at") + F.expr(f"INTERVAL {allowed}")
    in_time = (F.col("file_path") == F.col("object_key")) & (F.col("received_at") >= F.col("landed_at")) & (F.col("received_at") <= due)
    waited = files.join(named, in_time, "left").where("object_key is null")

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.select("file_path", "landed_at", due.alias("due_at")).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    with state_partitions(spark, partitions):
        q = waited.writeStream.option("checkpointLocation", checkpoint).foreachBatch(report).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def pass_time(spark: SparkSession, landed: str, events: str, until: str) -> None:
    """Tell both streams that all files and messages up to ``until`` (a timestamp as text) have arrived.

    The mark is a file without a name and a message that announces it.
    """
    moment = F.lit(until).cast("timestamp")
    mark = '{"Records": [{"eventName": "ObjectCreated:Mark", "s3": {"object": {"key": ""}}}]}'
    one = spark.range(1)
    one.select(F.lit("").alias("file_path"), moment.alias("landed_at")).write.mode("append").parquet(landed)
    one.select(F.lit(f"mark {until}").alias("message_id"), moment.alias("received_at"), F.lit(mark).alias("body")).write.mode("append").parquet(events)


def reported_files(spark: SparkSession, output: str) -> DataFrame:
    """All files reported so far by :func:`alert_unnotified_files`."""
    return spark.read.parquet(output).select("file_path", "landed_at", "due_at")
