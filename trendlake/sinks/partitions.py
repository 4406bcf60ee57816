"""Replacing partitions of catalog tables so that a stop never loses rows.

New rows go to a folder of their own.  Only when all of them are written does
the catalog point the partitions there, each in one step.  Until then readers,
and a run that starts after a stop, see the rows stored before.  Folders that no
partition points to any more stay where they are, for readers that still use them;
:func:`unused_folders` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.sinks.writers import write_partitioned

NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spec(name: str) -> str:
    """A partition's name, such as ``region=ca/load=3``, as SQL."""
    pairs = (part.split("=", 1) for part in name.split("/"))
    return "PARTITION (" + ", ".join(f"`{k}` = {'NULL' if v == NULL_VALUE else _text(unquote(v))}" for k, v in pairs) + ")"


def create_table(spark: SparkSession, table: str, schema: T.StructType, keys: list[str], path: str) -> None:
    """Register ``table``, partitioned by ``keys``, unless the catalog has it."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(keys)}) LOCATION {_text(path)}")


def partition_names(spark: SparkSession, table: str) -> set[str]:
    """Names of the partitions that the catalog lists for ``table``."""
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def in_partitions(keys: list[str], names: Iterable[str]) -> Column:
    """Condition that picks the rows of the named partitions; it looks at ``keys`` alone, so Spark reads no others."""
    values = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit(NULL_VALUE))) for k in keys]
    return F.concat_ws("/", *values).isin([unquote(name) for name in names])


def point_partitions(spark: SparkSession, table: str, places: dict[str, str]) -> None:
    """Point each named partition of ``table`` to a folder."""
    listed = partition_names(spark, table)
    if new := sorted(places.keys() - listed):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"{_spec(n)} LOCATION {_text(places[n])}" for n in new))
    for name in sorted(places.keys() & listed):
        spark.sql(f"ALTER TABLE {table} {_spec(name)} SET LOCATION {_text(places[name])}")
    spark.catalog.refreshTable(table)


def drop_partitions(spark: SparkSession, table: str, names: Iterable[str]) -> None:
    """Take partitions out of the catalog; their files stay."""
    if specs := ", ".join(map(_spec, sorted(names))):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
        spark.catalog.refreshTable(table)


def write_partitions(
    spark: SparkSession, table: str, rows: DataFrame, keys: list[str], path: str, kept: DataFrame | None = None
) -> dict[str, str]:
    """Write ``rows`` to a new folder below ``path``; the folder of each partition that they make up, by its name.

    ``kept`` holds rows of the table that stay in these partitions; they are
    copied without a shuffle.  The catalog keeps pointing to the partitions'
    folders of before.
    """
    run = uuid.uuid4().hex
    folder = f"{path}/{run}"
    columns = [f.name for f in spark.table(table).schema]
    write_partitioned(rows.select(columns), folder, keys, mode="append", kept=kept)
    # The partitions' names stand in the files' paths, which Spark lists without reading a row.
    files = spark.read.schema(rows.select(columns).schema).parquet(folder).inputFiles()
    names = {unquote(file).partition(f"/{run}/")[2].rpartition("/")[0] for file in files}
    return {name: f"{folder}/{name}" for name in names}


def replace_partitions(
    spark: SparkSession, table: str, rows: DataFrame, keys: list[str], path: str, kept: DataFrame | None = None
) -> set[str]:
    """Make ``rows`` the content of the partitions of ``table`` that they belong to; returns those partitions' names.

    ``rows`` may be computed from the partitions they replace.  ``kept`` is as
    in :func:`write_partitions`.  The table's files lie in folders below ``path``.
    """
    places = write_partitions(spark, table, rows, keys, path, kept)
    point_partitions(spark, table, places)
    return set(places)


def unused_folders(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Folders below ``path`` with files that no partition of ``table`` points to (``folder``, ``files``, ``bytes``)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    folder = lambda c: F.regexp_extract(c, "^(.*)/[^/]*$", 1)
    used = spark.table(table).select(folder("_metadata.file_path").alias("folder")).distinct()
    stored = files.groupBy(folder("_metadata.file_path").alias("folder")).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    return stored.join(used, "folder", "left_anti")
