"""Keyed streaming state: pass on the first arrival of each key.

Spark's built-in streaming de-duplication keeps whichever row of a key a
micro-batch happens to see first.  These jobs need the earliest row by a
time column, also inside one micro-batch, and must never emit a key again
however late a repeat arrives.

A streaming aggregation per key keeps, in the state store, the earliest row
(``min_by`` over the time column) and the first and last micro-batch times
that touched the key (``current_timestamp()`` is the batch's timestamp,
recorded in the offset log, so a replayed batch sees the same value).  In
update mode a micro-batch outputs the keys it touched; a key is new exactly
when its first and last batch times are equal.  Everything stays in the JVM
and the state holds one row per key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_arrivals(stream: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """The earliest row (by ``time_col``) of every key, emitted once, ever.

    The result is a streaming aggregation: write it with output mode
    ``update`` (for example through ``foreachBatch``).
    """
    columns = stream.columns
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min_by(F.struct(*columns), F.col(time_col)).alias("_row"),
            F.min("_batch_time").alias("_first_batch"),
            F.max("_batch_time").alias("_last_batch"),
        )
        .where(F.col("_first_batch") == F.col("_last_batch"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in columns])
    )


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a stateful query with ``n`` state partitions.

    A streaming query fixes the number of its state-store partitions when it
    first starts (from ``spark.sql.shuffle.partitions``) and keeps it in its
    checkpoint; later restarts reuse it.  Wrap ``start()`` in this context to
    choose it for this query only; ``None`` keeps the session's value.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)
