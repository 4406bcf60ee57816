"""Runs that maintain tables: any split of the input, stops, removals and new fields. All rows are made up for the tests."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trendlake.lake import Lake
from trendlake.plans import refresh, removals
from trendlake.schemas import FILE_COLUMNS
from trendlake.sinks import partitions
from trendlake.sources.fields import column_names, item_fields, write_fields_table

FILES = "file_path string, landed_at timestamp, content binary"
DOCS = "file_path string, region string, fetched_at timestamp, body string"
EVENTS = "message_id string, received_at timestamp, body string"


def day(n):
    return datetime(2021, 1, 1 + n)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def csv_file(name, region, records):
    """A landed file with (video_id, category_id) records; a category of ``bad`` makes a record invalid."""
    lines = [",".join(FILE_COLUMNS)]
    for video, category in records:
        value = {"video_id": video, "category_id": category, "comments_disabled": "false", "ratings_disabled": "False", "video_error_or_removed": "true"}
        lines.append(",".join(str(value.get(c, "1" if c == "views" else "")) for c in FILE_COLUMNS))
    return (f"raw_statistics/region={region}/{name}.csv", day(0), "\n".join(lines).encode())


def lookup(name, at, titles):
    items = [{"kind": "k", "etag": "e", "id": str(i), "snippet": {"title": t} if t else {}} for i, t in titles]
    return (f"reference/{name}.json", "us", day(at), json.dumps({"items": items}))


@pytest.fixture
def lake(spark):
    return Lake.for_run(spark, "maintenance")


def test_replaced_partitions_keep_odd_names_and_may_read_themselves(spark, lake):
    lake.ensure_databases(spark)
    table, path = f"`{lake.cleansed_db}`.`t`", f"{lake.cleansed}/t"
    rows = spark.createDataFrame([(1, "ca", 1), (2, "it's a/b=c+d %é", 1), (3, None, 2)], "x bigint, region string, load int")
    partitions.create_table(spark, table, rows.schema, ["region", "load"], path)
    partitions.replace_partitions(spark, table, rows, ["region", "load"], path)
    assert bag(spark.table(table)) == bag(rows)
    more = spark.table(table).where("load = 1").withColumn("x", F.col("x") + 10)
    partitions.replace_partitions(spark, table, more, ["region", "load"], path)
    assert sorted(r.x for r in spark.table(table).collect()) == [3, 11, 12]
    assert partitions.unused_folders(spark, table, path).count() == 2
    assert partitions.replace_partitions(spark, table, rows.limit(0), ["region", "load"], path) == set()


def test_a_stop_before_the_switch_leaves_the_old_rows(spark, lake, monkeypatch):
    lake.ensure_databases(spark)
    table, path = f"`{lake.cleansed_db}`.`t`", f"{lake.cleansed}/t"
    rows = spark.createDataFrame([(1, "ca")], "x bigint, region string")
    partitions.create_table(spark, table, rows.schema, ["region"], path)
    partitions.replace_partitions(spark, table, rows, ["region"], path)
    monkeypatch.setattr(partitions, "point_partitions", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        partitions.replace_partitions(spark, table, rows.withColumn("x", F.lit(2).cast("bigint")), ["region"], path)
    assert bag(spark.table(table)) == bag(rows)


FILE_ROWS = [
    csv_file("a", "ca", [("v1", 1), ("v1", 1), ("v2", 2), ("v3", "")]),
    csv_file("b", "us", [("v4", 3), ("v5", "bad"), ("v6", 4)]),
    csv_file("c", "ca", [("v7", 2), ("v8", 9)]),
    csv_file("d", "fr", [("v9", 1)]),
    csv_file("e", "gb", []),
]
DOC_ROWS = [
    lookup("x", 0, [(1, "Old"), (2, "Two"), (4, "Four")]),
    lookup("y", 3, [(1, "New"), (1, None), (3, "Three"), (4, None)]),
    ("reference/z.json", "us", day(9), '{"items": [{"id": "1", "sni'),  # cut off
]
TITLED = {("v1", "New"): 2, ("v2", "Two"): 1, ("v4", "Three"): 1, ("v7", "Two"): 1}


def run(spark, lake, files, docs):
    return refresh.refresh_lake(spark, lake, spark.createDataFrame(files, FILES), spark.createDataFrame(docs, DOCS))


def titled(spark, tables):
    return Counter((r.video_id, r.category_title) for r in spark.table(tables.analytics.name).collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_any_split_into_runs_gives_the_same_lake(spark, lake, seed):
    chance = random.Random(seed)
    when = {row[0]: chance.randrange(3) for row in FILE_ROWS + DOC_ROWS}
    for number in (0, 1, 2, 2):
        tables = run(spark, lake, *([r for r in rows if when[r[0]] <= number] for rows in (FILE_ROWS, DOC_ROWS)))
    assert titled(spark, tables) == TITLED
    assert spark.table(tables.statistics.name).count() == 8
    assert [r.reason for r in spark.table(tables.quarantine.name).collect()] == ["not_integer:category_id"]
    assert [r.file_path for r in spark.table(tables.rejected.name).collect()] == ["reference/z.json"]
    assert spark.table(tables.categories.name).count() == 7


@pytest.mark.parametrize("stopped", ["rejected", "analytics", "taken"])
def test_a_stopped_run_is_made_up_for(spark, lake, monkeypatch, stopped):
    run(spark, lake, FILE_ROWS[:2], DOC_ROWS[:1])
    write = partitions.replace_partitions

    def stop(session, table, *rest):
        if {"rejected": "rejected_documents", "analytics": "trending", "taken": "files_taken"}[stopped] in table:
            raise RuntimeError("stopped")
        return write(session, table, *rest)

    with monkeypatch.context() as m:
        m.setattr(refresh, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            # A title that a later lookup takes back before the run is repeated.
            run(spark, lake, FILE_ROWS[:3], [*DOC_ROWS, lookup("w", 4, [(2, "Wrong")])])
    tables = run(spark, lake, FILE_ROWS, [*DOC_ROWS, lookup("w", 4, [(2, "Wrong")]), lookup("v", 5, [(2, "Two")])])
    assert titled(spark, tables) == TITLED
    assert spark.table(tables.statistics.name).count() == 8


def message(number, at, *records):
    body = {"Records": [{"eventName": name, "eventTime": f"2021-01-{1 + t:02}T00:00:00Z", "s3": {"bucket": {"name": "b"}, "object": {"key": key}}} for name, t, key in records]}
    return (str(number), day(at), json.dumps(body))


def test_removed_files_leave_and_a_second_run_changes_nothing(spark, lake):
    lake.ensure_databases(spark)
    table, path = f"`{lake.cleansed_db}`.`s`", f"{lake.cleansed}/s"
    name = lambda region, n: f"raw_statistics/region={region}/{n}.csv"
    files = [("ca", "1"), ("ca", "2"), ("us", "3"), ("gb", "4"), ("gb", "no rows"), ("de", "5")]
    rows = spark.createDataFrame([(n, name(r, n), r) for r, n in files if n != "no rows"], "video_id string, file_path string, region string")
    partitions.create_table(spark, table, rows.schema, ["region"], path)
    partitions.replace_partitions(spark, table, rows, ["region"], path)
    gone, made = "ObjectRemoved:Delete", "ObjectCreated:Put"
    events = [
        message(1, 9, (made, 1, name("ca", "1")), (gone, 2, name("ca", "1"))),
        message(2, 1, (gone, 3, name("ca", "2"))),
        message(3, 0, (made, 4, name("ca", "2"))),  # delivered before the removal, but later
        message(4, 0, (gone, 5, name("us", "3")), (made, 5, name("us", "3"))),  # at the same time
        message(5, 0, (gone, 6, name("gb", "4"))),
        message(5, 7, (gone, 6, name("gb", "4"))),
        message(6, 0, ("ObjectRestore:Post", 8, name("de", "5"))),
    ]
    landed = spark.createDataFrame([(name(r, n),) for r, n in files] + [("raw_statistics/note.txt",)], "file_path string")
    states = removals.file_states(landed, spark.createDataFrame(events, EVENTS))
    got = {r.file_path.rsplit("/", 1)[1][:-4]: (r.removed, r.removed_at) for r in states.collect()}
    assert got == {"1": (True, day(2)), "2": (False, None), "3": (True, day(5)), "4": (True, day(6)), "no rows": (False, None), "5": (False, None)}
    removals.remove_files(spark, table, path, states)
    assert sorted(r.video_id for r in spark.table(table).collect()) == ["2", "5"]
    assert removals.listed_regions(spark, table) == {"ca", "gb", "de"}
    places = lambda: sorted(r[0] for r in spark.table(table).select("_metadata.file_path").collect())
    before = places()
    removals.remove_files(spark, table, path, states)
    assert places() == before and removals.listed_regions(spark, table) == {"ca", "gb", "de"}


def plain_fields(value, name=""):
    if not isinstance(value, dict):
        return {(name, value if isinstance(value, str) or value is None else json.dumps(value, separators=(",", ":")))}
    return set().union(*(plain_fields(v, f"{name}.{k}" if name else k) for k, v in value.items()))


def test_fields_at_any_depth(spark, lake):
    items = [
        {"id": "1", "snippet": {"title": 'a "b"', "more": {"deep": {"x": 12, "y": None, "z": [1, {"a": 2}]}}, "none": {}}},
        {"id": "2", "snippet": "text", "Id": True, "a b": {"c.d": "{}"}, "snippet_title": "1"},
    ]
    docs = spark.createDataFrame([("x.json", json.dumps({"items": items})), ("y.json", '{"items": []}')], "file_path string, body string")
    fields = item_fields(docs)
    want = {(n, *field) for n, item in enumerate(items) for field in plain_fields(item)}
    assert {(r.item_index, r.field, r.value) for r in fields.collect()} == want and fields.count() == len(want)
    lake.ensure_databases(spark)
    wide = spark.table(write_fields_table(spark, fields, f"{lake.cleansed}/fields", lake.cleansed_db, "fields"))
    assert len(wide.columns) == 2 + len({field for _, field, _ in want})
    rows = {r.item_index: r for r in wide.collect()}
    assert rows[0].snippet_more_deep_x == "12" and rows[0]["a b_c_d"] is None and (rows[1].snippet, rows[1]["a b_c_d"]) == ("text", "{}")
    assert column_names(["id", "Id", "a.b", "a_b"]) == {"Id": "Id", "a.b": "a_b", "a_b": "a_b_2", "id": "id_2"}
