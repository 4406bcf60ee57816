"""Cleansing transforms for daily statistics and category rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.schemas import STATISTICS_MAPPING

DEFAULT_REGIONS = ("ca", "gb", "us")


def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, str, str]] = STATISTICS_MAPPING) -> DataFrame:
    """Select, rename and type columns in one projection, in mapping order.

    Each entry is (source, source type, target, target type).  A value that
    cannot be cast becomes null; a missing source column, or one whose type is
    not the declared source type, is an error.  Unlisted columns are dropped.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for src, src_type, dst, dst_type in mapping:
        if src not in types:
            raise ValueError(f"mapping source column {src!r} is missing")
        if types[src] != src_type:
            raise ValueError(f"column {src!r} is {types[src]}, mapping expects {src_type}")
        c = F.col(src) if src_type == dst_type else F.col(src).try_cast(dst_type)
        cols.append(c.alias(dst))
    return df.select(*cols)


def filter_regions(df: DataFrame, regions: tuple[str, ...] | list[str] = DEFAULT_REGIONS) -> DataFrame:
    """Keep rows of the listed regions (exact match).

    On a table partitioned by region this is a partition filter, so the other
    regions' files are never listed or read.
    """
    return df.where(F.col("region").isin(list(regions)))


def cleanse_statistics_rows(df: DataFrame, regions: tuple[str, ...] | list[str] = DEFAULT_REGIONS) -> DataFrame:
    """The 17 cleansed columns of the listed regions' rows, values unchanged."""
    return apply_mapping(filter_regions(df, regions))
