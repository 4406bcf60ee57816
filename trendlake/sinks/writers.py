"""Writers: partitioned Parquet, write modes, catalog tables, compaction, manifests.

Write modes follow the three choices a loader offers:

* ``append``                add new files, keep everything already there
* ``overwrite``             replace the whole table
* ``overwrite_partitions``  replace only the partitions present in the new data

Partition overwrites use Spark's dynamic partition overwrite, so a rerun of a
job replaces exactly the partitions it writes and leaves others alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("append", "overwrite", "overwrite_partitions")
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    w = df.write.format("parquet").option("compression", "snappy")
    if mode == "append":
        w = w.mode("append")
    elif mode == "overwrite":
        w = w.mode("overwrite").option("partitionOverwriteMode", "static")
    else:
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def write_partitioned(df: DataFrame, path: str, keys: list[str], mode: str = "overwrite_partitions", kept: DataFrame | None = None) -> None:
    """Snappy Parquet under ``path``, one folder per value of ``keys``.

    Rows are rebalanced by the partition keys first (an adaptive shuffle that
    also splits a large partition value over several writers), so each task
    writes few files and no single task receives every region.  ``kept`` rows
    are written too, by the tasks that read them: they come from files that
    were partitioned this way before, so they need no shuffle.
    """
    balanced = df.hint("rebalance", *keys)
    if kept is not None:
        balanced = kept.select(*df.columns).unionByName(balanced)
    _writer(balanced, mode, keys).save(path)


def empty_values(df: DataFrame, path: str, key: str, values: Iterable[str]) -> None:
    """Empty the partitions of ``values`` that have no rows in ``df``, which a partition overwrite leaves as they were."""
    found = {r[0] for r in df.select(key).where(F.col(key).isin(list(values))).distinct().collect()}
    for value in sorted(set(values) - found):
        df.drop(key).limit(0).write.mode("overwrite").parquet(f"{path}/{key}={value}")


def write_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    database: str,
    table: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    whole: Iterable[str] = (),
) -> str:
    """Write ``df`` to ``path`` and register it as ``database.table``.

    The table is external (its files stay at ``path``).  Partitioned tables
    get their partition list refreshed from storage after the write.  ``whole``
    names values of a single partition key that ``df`` covers wholly: those
    without rows in it are emptied.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    data = df.hint("rebalance", *partition_by) if partition_by else df
    _writer(data, mode, partition_by).save(path)
    if whole:
        empty_values(df, path, partition_by[0], whole)
    exists = spark.catalog.tableExists(f"{database}.{table}")
    if not exists:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {database}.{table} SYNC PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a Parquet dataset: path, bytes and rows.

    Uses the hidden ``_metadata`` columns of the scan, so rows are counted per
    file by a distributed aggregate and nothing but the footer-level columns
    is materialised.
    """
    df = spark.read.parquet(path)
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def compact_partitions(df: DataFrame, path: str, key: str, sizes: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite ``df`` partitioned by ``key`` with at most one file per ``target_bytes``.

    ``sizes`` gives the current bytes of each partition value (``key``,
    ``bytes``).  Each value is cut into ``ceil(bytes / target)`` buckets (at
    least one); rows are hashed into a bucket and shuffled by (value, bucket),
    so every bucket is written by one task as one file and different values
    and buckets are written in parallel.  A task that happens to receive two
    buckets of one value writes them as one file, which only lowers the count.
    """
    buckets = sizes.select(
        key, F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int").alias("_buckets")
    )
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    with_bucket = df.join(buckets, key, "left").withColumn(
        "_bucket", F.pmod(row_hash, F.coalesce(F.col("_buckets"), F.lit(1)))
    )
    out = with_bucket.repartition(key, "_bucket").drop("_buckets", "_bucket")
    _writer(out, "overwrite", [key]).save(path)


def layer_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Files under ``path`` (recursively) matching ``glob``, with their byte length.

    The binary-file source lists and stats files without reading their bytes
    when ``content`` is not selected.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
        .select("path", "length")
    )
