"""Readers for the landed tables of a lake folder.

A lake folder holds one Parquet dataset per landed table:

* ``video_stats``   daily trending rows as read from the landed CSV files
* ``stat_files``    raw statistics files as landed (path, time, bytes)
* ``category_docs`` category lookup documents as landed (path, region, time, text)
* ``object_events`` object-arrival notification messages

Readers select only the columns a job needs so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("video_stats", "stat_files", "category_docs", "object_events")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def video_stats(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "video_stats", columns)


def stat_files(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "stat_files", columns)


def category_docs(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "category_docs", columns)


def object_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "object_events", columns)
