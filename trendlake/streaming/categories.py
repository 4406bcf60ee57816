"""Cleansing category documents as they land.

The landing folder holds one JSON document per file, in folders of any depth.
A file stream reads each new file whole; every micro-batch is cleansed by the
same transform as the batch job and written into its own ``batch_id``
folder, overwriting it, so a replayed batch replaces its own output instead
of duplicating it.  The file source's log makes a restart resume after the
last processed file, and a file landed again under the same path is not read
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.schemas import CATEGORY_COLUMNS
from trendlake.sources.documents import document_items, rejected_documents, relative_path

REFERENCE_PREFIX = "raw_statistics_reference_data/"


def document_stream(spark: SparkSession, landing: str) -> DataFrame:
    """(file_path, body) of each ``*.json`` file landing at any depth below ``landing``.

    ``file_path`` is the file's path relative to the landing root, under the
    reference-data prefix, as the landed objects are named.
    """
    root = landing.rstrip("/")
    raw = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    return raw.select(F.concat(F.lit(REFERENCE_PREFIX), relative_path(root)).alias("file_path"), F.col("value").alias("body"))


def cleanse_on_arrival(spark: SparkSession, landing: str, output: str, checkpoint: str) -> None:
    """Cleanse each landed document once; rejected files are reported with the reason."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = document_items(batch, keep=["file_path"]).select("file_path", *CATEGORY_COLUMNS)
        items.write.mode("overwrite").parquet(f"{output}/items/batch_id={batch_id}")
        rejected_documents(batch).write.mode("overwrite").parquet(f"{output}/rejected/batch_id={batch_id}")

    q = (
        document_stream(spark, landing)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def cleansed_items(spark: SparkSession, output: str) -> DataFrame:
    """All items cleansed so far, with their source file."""
    return spark.read.parquet(f"{output}/items").select("file_path", *CATEGORY_COLUMNS)
