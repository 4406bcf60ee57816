"""Exact ranks within groups of any size.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task.  When a group is a region, a category or one region's
day, a single group can hold a large share of all rows.  This module ranks
without that limit:

1. range-partition the rows by (group, order) and sort inside each
   partition, so a large group is cut into consecutive slices held by
   several tasks;
2. number rows inside each partition (``monotonically_increasing_id`` is
   consecutive within a partition) and save the result with a reliable
   checkpoint, which fixes the slices and numbers once;
3. count each group's rows per partition (a small table: about one row per
   group plus one per partition boundary) and add up, per group, the rows
   in earlier partitions;
4. rank = rows of the group in earlier partitions + position inside the
   partition.

The result equals ``row_number()`` over the same total order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.lake import work_root


def rank_within_groups(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group under ``order``.

    ``order`` should be a total order within a group (add a unique tie-break
    column) for the ranks to be deterministic.
    """
    spark = df.sparkSession
    work_root(spark)  # a reliable checkpoint folder must be set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + order
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint()
    )
    spans = numbered.groupBy("_pid", *group).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(f"_o_{g}") for g in group],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = numbered["_pid"] == offsets["_opid"]
    for g in group:
        cond = cond & numbered[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = numbered.join(offsets, cond)
    return joined.select(
        *df.columns, (F.col("_idx") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int").alias(name)
    )
