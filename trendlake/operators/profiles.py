"""Profiles of counter columns that add up over loads.

A load's profile holds, per region and column, exact counts and limits and a
sketch of the values.  Profiles of several loads merge without their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.dates import utc_date
from trendlake.schemas import COUNTER_COLUMNS

# Size of the sketches: ranks are off by about 0.3% of the values at 1,000.
SKETCH_SIZE = 1_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def load_profiles(stats: DataFrame) -> DataFrame:
    """One row per load (UTC date of landed_at), region and counter column."""
    load = F.date_format(utc_date("landed_at"), "yyyy-MM-dd").alias("load")
    values = stats.select("region", load, *COUNTER_COLUMNS).unpivot(["region", "load"], COUNTER_COLUMNS, "column_name", "value")
    return values.groupBy("region", "load", "column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.kll_sketch_agg_bigint("value", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """Profile of each region and column over all loads in ``profiles``."""
    merged = profiles.groupBy("region", "column_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_bigint("sketch").alias("sketch"),
    )
    rank = lambda p: F.when(F.col("rows") > F.col("nulls"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)))
    return merged.select("region", "column_name", "rows", "nulls", "min_value", "max_value", *[rank(p).alias(n) for n, p in PERCENTILES.items()])
