"""Declared schemas and the fixed statistics column mapping."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 statistics columns in file order, with their cleansed types; the
# cleansed table adds the partition column ``region`` as the 17th.
STATISTICS_FIELDS: list[tuple[str, str]] = [
    ("video_id", "string"),
    ("trending_date", "string"),
    ("title", "string"),
    ("channel_title", "string"),
    ("category_id", "bigint"),
    ("publish_time", "string"),
    ("tags", "string"),
    ("views", "bigint"),
    ("likes", "bigint"),
    ("dislikes", "bigint"),
    ("comment_count", "bigint"),
    ("thumbnail_link", "string"),
    ("comments_disabled", "boolean"),
    ("ratings_disabled", "boolean"),
    ("video_error_or_removed", "boolean"),
    ("description", "string"),
]

FILE_COLUMNS: list[str] = [name for name, _ in STATISTICS_FIELDS]
CLEANSED_COLUMNS: list[str] = FILE_COLUMNS + ["region"]
COUNTER_COLUMNS: list[str] = ["views", "likes", "dislikes", "comment_count"]
FLAG_COLUMNS: list[str] = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]

# (source, source type, target, target type) for every cleansed column.  All
# entries keep their name and type; the mapping also fixes column order.
STATISTICS_MAPPING: list[tuple[str, str, str, str]] = [
    (name, kind, name, kind) for name, kind in STATISTICS_FIELDS
] + [("region", "string", "region", "string")]

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "boolean": T.BooleanType()}

CLEANSED_SCHEMA = T.StructType(
    [T.StructField(n, _SPARK_TYPES[k]) for n, k in STATISTICS_FIELDS]
    + [T.StructField("region", T.StringType())]
)

# The landed statistics table as delivered: the cleansed columns plus the time
# the file holding the row landed.
VIDEO_STATS_SCHEMA = T.StructType(
    CLEANSED_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())]
)

# One category lookup item as it appears inside a document's ``items`` array.
CATEGORY_ITEM_DDL = (
    "STRUCT<kind: STRING, etag: STRING, id: STRING, "
    "snippet: STRUCT<channelId: STRING, title: STRING, assignable: BOOLEAN>>"
)

# Cleansed category table: the item's leaves with snake-case names.
CATEGORY_COLUMNS: list[str] = [
    "kind",
    "etag",
    "id",
    "snippet_channel_id",
    "snippet_title",
    "snippet_assignable",
]

# The parts of an object notification that the jobs read.
NOTIFICATION_DDL = (
    "STRUCT<Records: ARRAY<STRUCT<eventName: STRING, eventTime: STRING, "
    "s3: STRUCT<bucket: STRUCT<name: STRING>, "
    "object: STRUCT<key: STRING, size: BIGINT, sequencer: STRING>>>>>"
)
