"""The whole lake kept up to date, run after run.

Each run takes the landed files that no earlier run took, in any order:
statistics CSV files and category documents go to the cleansed tables, and the
analytics table follows both.  All tables have the run's number, ``load``, as
their last partition column.

* Rows of new files are new partitions.
* A new document may change the title of a category, or give one to an id that
  had none.  Statistics of earlier runs may then have other titles, so every
  analytics partition with such an id is computed anew.  The result is the same
  as if all files had come in one run.
* The list of files taken is written last.  Partitions with a number beyond it
  are left from a run that was stopped; the next run drops them from the catalog
  and takes their files itself.  Readers see each partition as it was or as it
  is now, never a part of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.text import region_folder
from trendlake.lake import Lake, new_run_folder
from trendlake.operators.categories import category_dimension
from trendlake.operators.cleanse import DEFAULT_REGIONS
from trendlake.operators.enrich import enrich_with_category
from trendlake.operators.quality import DEFAULT_RULESET, evaluate_rules, publish_results
from trendlake.plans.files import quarantined, stored_records, typed_rows
from trendlake.schemas import CATEGORY_COLUMNS, CLEANSED_COLUMNS, CLEANSED_SCHEMA
from trendlake.sinks.partitions import create_table, drop_partitions, partition_names, replace_partitions
from trendlake.sources.documents import document_items, rejected_documents


@dataclass(frozen=True)
class LoadTable:
    """A catalog table partitioned by the run that wrote its rows."""

    name: str
    path: str
    keys: tuple[str, ...]

    def write(self, rows: DataFrame, load: int) -> None:
        replace_partitions(rows.sparkSession, self.name, rows.withColumn("load", F.lit(load)), list(self.keys), self.path)

    def loads(self, spark: SparkSession) -> dict[str, int]:
        """The run's number of each partition."""
        return {name: int(name.rsplit("load=", 1)[1]) for name in partition_names(spark, self.name)}


def _load_table(spark: SparkSession, database: str, root: str, name: str, columns: str | T.StructType, *keys: str) -> LoadTable:
    schema = columns if isinstance(columns, T.StructType) else T.StructType.fromDDL(columns)
    table = LoadTable(f"`{database}`.`{name}`", f"{root}/{name}", (*keys, "load"))
    create_table(spark, table.name, T.StructType(schema.fields + [T.StructField("load", T.IntegerType())]), list(table.keys), table.path)
    return table


class LakeTables:
    """The tables that runs maintain, created where the catalog lacks them."""

    def __init__(self, spark: SparkSession, lake: Lake):
        lake.ensure_databases(spark)
        raw, cleansed, analytics = (lake.raw_db, lake.raw), (lake.cleansed_db, lake.cleansed), (lake.analytics_db, lake.analytics)
        titled = T.StructType(CLEANSED_SCHEMA.fields + [T.StructField("category_title", T.StringType())])
        items = "kind string, etag string, id bigint, snippet_channel_id string, snippet_title string, snippet_assignable boolean"
        self.statistics = _load_table(spark, *cleansed, "statistics", CLEANSED_SCHEMA, "region")
        self.categories = _load_table(spark, *cleansed, "categories", f"{items}, fetched_at timestamp")
        self.analytics = _load_table(spark, *analytics, "trending", titled, "region")
        self.quarantine = _load_table(spark, *raw, "quarantine", "file_path string, record_number bigint, reason string")
        self.rejected = _load_table(spark, *raw, "rejected_documents", "file_path string, reason string")
        self.taken = _load_table(spark, *raw, "files_taken", "file_path string")


def changed_titles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids (``category_id``) whose title isn't the same in two sets of titles (id, category_title)."""
    old = before.withColumnRenamed("category_title", "old_title")
    both = after.join(old, "id", "full")
    return both.where(~F.col("category_title").eqNullSafe(F.col("old_title"))).select(F.col("id").alias("category_id"))


def refresh_analytics(spark: SparkSession, tables: LakeTables, load: int, anew: bool = False) -> None:
    """Bring the analytics table in step with the cleansed tables, which hold run ``load`` already.

    ``anew`` also computes the partitions whose titles seem unchanged.
    """
    items = spark.table(tables.categories.name).withColumnRenamed("load", "taken_in")
    titles = category_dimension(items).where("category_title is not null")
    before = category_dimension(items.where(F.col("taken_in") < (0 if anew else load))).where("category_title is not null")
    statistics = spark.table(tables.statistics.name)
    # Partitions with a changed title: at most as many as the catalog lists.
    retitled = statistics.where(F.col("load") < load).join(changed_titles(before, titles), "category_id", "left_semi")
    loads = {r.load for r in retitled.select("load").distinct().collect()} | {load}
    rows = enrich_with_category(statistics.where(F.col("load").isin(loads)), titles)
    written = replace_partitions(spark, tables.analytics.name, rows, list(tables.analytics.keys), tables.analytics.path)
    emptied = {name for name, number in tables.analytics.loads(spark).items() if number in loads} - written
    drop_partitions(spark, tables.analytics.name, emptied)


def refresh_lake(spark: SparkSession, lake: Lake, files: DataFrame, docs: DataFrame, regions=DEFAULT_REGIONS) -> LakeTables:
    """Take what is new in ``files`` (file_path, content) and ``docs`` (file_path, fetched_at, body) into all tables.

    Only files in the folders of ``regions`` are taken.  Invalid records are
    quarantined, rejected documents reported, and the ruleset's outcome on the
    new statistics is published best effort.
    """
    tables = LakeTables(spark, lake)
    load = max(tables.taken.loads(spark).values(), default=0) + 1
    stopped = False
    for table in (tables.statistics, tables.categories, tables.analytics, tables.quarantine, tables.rejected):
        left = {name for name, number in table.loads(spark).items() if number >= load}
        drop_partitions(spark, table.name, left)
        stopped = stopped or bool(left)

    taken = spark.table(tables.taken.name).select("file_path")
    files = files.where(region_folder("file_path").isin(list(regions))).join(taken, "file_path", "left_anti")
    docs = docs.join(taken, "file_path", "left_anti")
    paths = files.select("file_path").unionByName(docs.select("file_path"))
    if paths.isEmpty():
        return tables

    records = stored_records(spark, files, f"{new_run_folder(spark, 'records')}/statistics")
    tables.quarantine.write(quarantined(records), load)
    tables.statistics.write(typed_rows(records).select(CLEANSED_COLUMNS), load)
    tables.rejected.write(rejected_documents(docs), load)
    tables.categories.write(document_items(docs, keep=["fetched_at"]).select(*CATEGORY_COLUMNS, "fetched_at"), load)
    # A stopped run may have given earlier partitions titles of documents that count differently now.
    refresh_analytics(spark, tables, load, anew=stopped)
    results = evaluate_rules(spark.table(tables.statistics.name).where(F.col("load") == load), DEFAULT_RULESET)
    publish_results(spark, results, f"{lake.cleansed}/_quality_results", f"refresh_lake:{load}")
    tables.taken.write(paths, load)
    return tables
