"""Every field of the category items, at any depth.

Items are read as variants, so no field has to be known beforehand: objects are
opened level by level until only plain values and arrays are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.lake import work_root
from trendlake.sinks.writers import write_table
from trendlake.sources.documents import validate_documents


def item_fields(docs: DataFrame) -> DataFrame:
    """file_path, item_index, field and value of each field in the items of usable ``docs``.

    ``field`` is the names leading to it, joined by dots.  Strings stay as they
    are, a JSON null is null, and all other values, arrays among them, are JSON text.
    Empty objects have no fields.
    """
    work_root(docs.sparkSession)
    items = validate_documents(docs).where("status = 'ok'").select("file_path", F.posexplode("_elements").alias("item_index", "item"))
    level = items.select("file_path", "item_index", F.lit(None).cast("string").alias("field"), F.parse_json("item").alias("value"))
    plain = []
    while True:
        kind = F.schema_of_variant("value")
        level = level.withColumn("kind", kind).checkpoint()
        text = F.when(F.col("kind") == "STRING", F.variant_get("value", "$", "string")).when(F.col("kind") != "VOID", F.to_json("value"))
        plain.append(level.where(~F.col("kind").startswith("OBJECT")).select("file_path", "item_index", "field", text.alias("value")))
        opened = level.where(F.col("kind").startswith("OBJECT"))
        if opened.isEmpty():
            return reduce(DataFrame.unionByName, plain)
        inner = opened.select("file_path", "item_index", "field", F.explode(F.variant_get("value", "$", "map<string,variant>")).alias("name", "value"))
        level = inner.select("file_path", "item_index", F.concat_ws(".", "field", "name").alias("field"), "value")


def column_names(fields: list[str]) -> dict[str, str]:
    """A column for each field: dots become underscores, and names that a catalog can't tell apart get numbers."""
    names: dict[str, str] = {}
    used = {"file_path", "item_index"}
    for field in sorted(fields):
        name = plain = field.replace(".", "_") or "_"
        number = 1
        while name.lower() in used:
            number += 1
            name = f"{plain}_{number}"
        used.add(name.lower())
        names[field] = name
    return names


def write_fields_table(spark: SparkSession, fields: DataFrame, path: str, database: str, table: str) -> str:
    """Store ``fields`` (see :func:`item_fields`) with one row per item and one text column per field found."""
    found = [r.field for r in fields.select("field").distinct().collect()]  # the table's columns
    columns = [F.max(F.when(F.col("field") == field, F.col("value"))).alias(name) for field, name in column_names(found).items()]
    wide = fields.groupBy("file_path", "item_index").agg(F.count("field").alias("_fields"), *columns).drop("_fields")
    return write_table(spark, wide, path, database, table)
