"""Category lookup documents: validation and flattening.

A lookup document is one JSON object whose ``items`` array lists categories:
``{kind, etag, id (quoted digits), snippet: {channelId, title, assignable}}``.
Each landed file is checked as a whole before any of its items is used:

=================  ==========================================================
status             meaning (the first that applies)
=================  ==========================================================
``not_json_name``  the path does not end in ``.json``
``invalid_json``   the text is not exactly one JSON object
``no_items``       ``items`` is missing, not an array, or empty
``bad_id``         some item's ``id`` is not a string of ASCII digits
``ok``             usable
=================  ==========================================================

Only ``ok`` documents contribute rows; the others are reported with their
status, so one broken file never stops a job or half-loads.  Everything runs as
per-row JSON expressions: no shuffle, no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.schemas import CATEGORY_ITEM_DDL

_ENVELOPE_DDL = "STRUCT<items: STRING, _corrupt_record: STRING>"
_ENVELOPE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def _status(path: Column, body: Column) -> tuple[Column, Column, Column, Column]:
    env = F.from_json(body, _ENVELOPE_DDL, _ENVELOPE_OPTIONS)
    # JSON allows space, tab, line feed and carriage return around a value.
    trimmed = F.regexp_replace(body, r"^[ \t\n\r]+|[ \t\n\r]+$", "")
    one_object = (
        body.isNotNull()
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & env.isNotNull()
        & env["_corrupt_record"].isNull()
        # Two objects, or one with more text behind it, aren't one document.
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
        & F.try_parse_json(body).isNotNull()
    )
    # Each element of items as its own JSON text; null unless items is an array
    # (a string may look like one).
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), "$.items", "variant"))
    elements = F.when(kind.startswith("ARRAY"), F.from_json(env["items"], "ARRAY<STRING>"))
    # An id is good when it is a JSON string of ASCII digits that fits a bigint:
    # a JSON number parses as BIGINT while a quoted one does not.
    good_id = F.transform(
        elements,
        lambda e: F.coalesce(
            F.get_json_object(e, "$.id").rlike(r"^[0-9]+\z")
            & F.from_json(e, "STRUCT<id: BIGINT>")["id"].isNull()
            & F.get_json_object(e, "$.id").try_cast("bigint").isNotNull(),
            F.lit(False),
        ),
    )
    status = (
        F.when(~F.coalesce(path.endswith(".json"), F.lit(False)), F.lit("not_json_name"))
        .when(~one_object, F.lit("invalid_json"))
        .when(F.coalesce(F.size(elements), F.lit(0)) <= 0, F.lit("no_items"))
        .when(F.exists(good_id, lambda g: ~g), F.lit("bad_id"))
        .otherwise(F.lit("ok"))
    )
    return status, elements, env, good_id


def validate_documents(docs: DataFrame, path_col: str = "file_path", body_col: str = "body") -> DataFrame:
    """Add ``status``, ``items`` and ``duplicate_ids`` to each document row.

    ``items`` is the number of elements of ``items`` (null for unreadable
    files); ``duplicate_ids`` is items minus distinct ids, for documents whose
    items could be read (``ok`` and ``bad_id``).
    """
    status, elements, _, _ = _status(F.col(path_col), F.col(body_col))
    ids = F.transform(elements, lambda e: F.get_json_object(e, "$.id"))
    n_items = F.coalesce(F.size(elements), F.lit(0)).cast("bigint")
    readable = ~status.isin("not_json_name", "invalid_json")
    return (
        docs.withColumn("status", status)
        .withColumn("items", F.when(readable, F.greatest(n_items, F.lit(0)).cast("bigint")))
        .withColumn(
            "duplicate_ids",
            F.when(
                F.col("status").isin("ok", "bad_id"),
                (F.size(elements) - F.size(F.array_distinct(ids))).cast("bigint"),
            ),
        )
        .withColumn("_elements", elements)
    )


def document_items(docs: DataFrame, keep: list[str] | None = None, path_col: str = "file_path", body_col: str = "body") -> DataFrame:
    """One row per item of every ``ok`` document, with the six cleansed columns.

    ``keep`` names document columns (such as ``file_path``, ``region`` or
    ``fetched_at``) to carry onto each item row, placed first.  ``id`` becomes
    a bigint; strings, including the quotes inside etags, are kept exactly.
    An empty ``items`` array gives no rows; repeated items are all kept.
    """
    keep = keep or []
    checked = validate_documents(docs, path_col, body_col).where(F.col("status") == "ok")
    item = F.from_json(F.col("_element"), CATEGORY_ITEM_DDL)
    return (
        checked.select(*keep, F.posexplode("_elements").alias("item_index", "_element"))
        .select(
            *keep,
            "item_index",
            item["kind"].alias("kind"),
            item["etag"].alias("etag"),
            item["id"].cast("bigint").alias("id"),
            item["snippet"]["channelId"].alias("snippet_channel_id"),
            item["snippet"]["title"].alias("snippet_title"),
            item["snippet"]["assignable"].alias("snippet_assignable"),
        )
    )


def rejected_documents(docs: DataFrame, path_col: str = "file_path", body_col: str = "body") -> DataFrame:
    """Files named ``*.json`` that cannot be cleansed, with the reason."""
    return (
        validate_documents(docs, path_col, body_col)
        .where(~F.col("status").isin("ok", "not_json_name"))
        .select(F.col(path_col).alias("file_path"), F.col("status").alias("reason"))
    )



def region_snapshots(docs: DataFrame) -> DataFrame:
    """Per (region, snapshot, id): the smallest title and that item's flag.

    A snapshot is all ``ok`` documents of a ``region`` with one ``fetched_at``,
    and has at least one item.  When it lists an id twice its
    smallest title (binary order) counts, with the assignable flag of the item
    carrying that title; a missing title counts only if there is no other.
    """
    items = document_items(docs, keep=["file_path", "region", "fetched_at"])
    return items.groupBy("region", "fetched_at", F.col("id").alias("category_id")).agg(
        F.min("file_path").alias("file_path"),
        F.min_by(F.struct("snippet_title", "snippet_assignable"), F.struct(F.col("snippet_title").isNull(), "snippet_title", F.col("snippet_assignable").cast("int"))).alias("v")
    ).select(
        "region",
        "file_path",
        "fetched_at",
        "category_id",
        F.col("v.snippet_title").alias("title"),
        F.col("v.snippet_assignable").alias("assignable"),
    )


def read_landed_documents(spark, root: str, glob: str = "*.json", prefix: str = "") -> DataFrame:
    """(file_path, body) of every document file below ``root`` matching ``glob``.

    Each file is read whole (one document per file), however deep it lies;
    ``file_path`` is the path relative to ``root`` with ``prefix`` in front,
    so landed documents keep the names they arrived with.  Validation and
    flattening then apply as for documents held in a table.
    """
    base = root.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(base, wholetext=True)
    )
    return raw.select(F.concat(F.lit(prefix), relative_path(base)).alias("file_path"), F.col("value").alias("body"))


def relative_path(root: str) -> Column:
    """Path below ``root`` of the file a row was read from, with its name as it is (``+`` stays ``+``)."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", root).strip("/") + "/"
    return F.substr(path, F.position(F.lit(below), path) + len(below))
