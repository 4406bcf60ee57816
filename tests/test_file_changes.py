"""Files mended or rid of a channel's records, and releases of the statistics. Rows and damaged bytes are made up for the tests."""

import hashlib
from datetime import datetime

import pytest

from trendlake.lake import Lake
from trendlake.plans import  releases
from trendlake.schemas import FILE_COLUMNS, VIDEO_STATS_SCHEMA
from trendlake.sinks import partitions
from trendlake.sources import tables

FILES = "file_path string, content binary"


def valid_length(data, at):
    """Length of the well-formed UTF-8 sequence at a place, 0 if there is none."""
    for n in range(1, 5):
        try:
            if at + n <= len(data) and len(data[at : at + n].decode()) == 1:
                return n
        except UnicodeDecodeError:
            pass
    return 0


def mended(data):
    out, at, changes = b"", 0, 0
    while at < len(data):
        if n := valid_length(data, at):
            out += data[at : at + n]
        else:
            out, changes, n = out + data[at : at + 1].decode("latin-1").encode(), changes + 1, 1
        at += n
    return out, changes


def record(video, channel, views="1"):
    value = {"video_id": video, "channel_title": channel, "category_id": "1", "views": views}
    flags = ("comments_disabled", "ratings_disabled", "video_error_or_removed")
    return ",".join("false" if c in flags else value.get(c, "") for c in FILE_COLUMNS)


def loads(spark, *rows):
    """Statistics rows of (video_id, views, day of landing)."""
    named = [{"region": "ca", "video_id": v, "trending_date": "20.01.02", "views": n, "landed_at": datetime(2020, 2, d)} for v, n, d in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in VIDEO_STATS_SCHEMA.names) for r in named], VIDEO_STATS_SCHEMA)


def test_readers_keep_a_whole_release_and_can_return(spark, monkeypatch):
    lake = Lake.for_run(spark, "releases")
    lake.ensure_databases(spark)
    view = f"{lake.cleansed_db}.statistics"
    seen = lambda: sorted((r.video_id, r.views) for r in spark.table(view).collect())
    releases.publish_release(spark, lake, "2020-01", loads(spark, ("a", 1, 1), ("b", 1, 1)))
    second = loads(spark, ("b", 2, 2), ("c", 2, 2))

    def stop(*_):
        raise RuntimeError("stopped")

    old, new = [("a", 1), ("b", 1)], [("a", 1), ("b", 2), ("c", 2)]
    for step, left in (("write_partitions", old), ("point_partitions", old), ("_turn_view", old), ("replace_partitions", new)):
        with monkeypatch.context() as m:
            m.setattr(releases, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                releases.publish_release(spark, lake, "2020-02", second)
        assert seen() == left
    releases.publish_release(spark, lake, "2020-02", second)
    assert seen() == new
    summary = releases.release_summary(spark, lake, "2020-02").first()
    assert (summary.rows, summary.new_rows, summary.replaced_rows) == (3, 1, 1)
    releases.switch_release(spark, lake, "2020-01")
    assert seen() == old
    releases.publish_release(spark, lake, "2020-02", second)
    assert seen() == old
    with pytest.raises(ValueError, match="no finished release"):
        releases.switch_release(spark, lake, "2020-03")


def test_a_release_shuffles_only_what_its_load_brings(spark, monkeypatch):
    lake = Lake.for_run(spark, "releases")
    lake.ensure_databases(spark)
    plans, write = [], releases.write_partitions

    def written(spark, table, rows, keys, path, kept):
        plans.append(kept._jdf.queryExecution().optimizedPlan().toString())
        return write(spark, table, rows, keys, path, kept)

    monkeypatch.setattr(releases, "write_partitions", written)
    releases.publish_release(spark, lake, "2020-01", loads(spark, ("a", 1, 1), ("b", 1, 1)))
    releases.publish_release(spark, lake, "2020-02", loads(spark, ("b", 2, 2), ("b", 2, 2), ("c", 2, 2)))
    assert not any(step in plans[-1] for step in ("Aggregate", "RebalancePartitions"))
    rows = spark.table(releases.release_table(lake, "2020-02")).collect()
    assert sorted((r.video_id, r.views, r.first_release, r.last_release) for r in rows) == [
        ("a", 1, "2020-01", "2020-01"), ("b", 2, "2020-01", "2020-02"), ("c", 2, "2020-02", "2020-02"),
    ]


def test_summaries_of_releases_read_each_partition_folder_once(spark):
    lake = Lake.for_run(spark, "releases")
    lake.ensure_databases(spark)
    row = lambda region, video, month, views, day: {
        "region": region, "video_id": video, "trending_date": f"20.01.{month:02}", "views": views, "landed_at": datetime(2020, 3, day),
    }
    batches = {
        "2020-01": [row("ca", "a", 1, 5, 1), row("ca", "b", 1, None, 1), row("gb", "a", 1, None, 1)],
        "2020-02": [row("ca", "a", 2, 7, 2), row("ca", "a", 2, 7, 2), row("ca", "b", 1, 3, 2)],
        "2020-03": [row("us", "c", 3, 1, 3), row("ca", "a", 2, 9, 3), row("ca", None, 2, 4, 3)],
    }
    for name, rows in batches.items():
        load = spark.createDataFrame([tuple(r.get(c) for c in VIDEO_STATS_SCHEMA.names) for r in rows], VIDEO_STATS_SCHEMA)
        releases.publish_release(spark, lake, name, load)
    summary = releases.release_summary(spark, lake, *batches)
    want = [
        ("2020-01", "ca", 2, 2, 5, 2, 0), ("2020-01", "gb", 1, 1, None, 1, 0),
        ("2020-02", "ca", 3, 2, 15, 1, 1), ("2020-02", "gb", 1, 1, None, 0, 0),
        ("2020-03", "ca", 4, 2, 21, 1, 1), ("2020-03", "gb", 1, 1, None, 0, 0), ("2020-03", "us", 1, 1, 1, 1, 0),
    ]
    held = lambda df: sorted((r.release, r.region, r.rows, r.videos, r.total_views, r.new_rows, r.replaced_rows) for r in df.collect())
    assert held(summary) == want
    assert all(held(releases.release_summary(spark, lake, name)) == [r for r in want if r[0] == name] for name in batches)
    # One scan per release, of the partitions that it wrote, and one for the videos.
    plan = summary._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 4 and plan.count("PartitionFilters: [concat_ws") == 3


def test_partition_names_come_from_the_file_list(spark):
    lake = Lake.for_run(spark, "names")
    lake.ensure_databases(spark)
    table, path = f"`{lake.cleansed_db}`.`names`", f"{lake.cleansed}/names"
    rows = spark.createDataFrame([(1, "a b"), (2, "a+b/c%d"), (3, "é:x=1"), (4, None), (5, "a%2Fb"), (5, "a%2Fb")], "x int, name string")
    partitions.create_table(spark, table, rows.schema, ["name"], path)
    assert partitions.replace_partitions(spark, table, rows, ["name"], path) == partitions.partition_names(spark, table)
    assert sorted(map(repr, spark.table(table).collect())) == sorted(map(repr, rows.collect()))
    for name in partitions.partition_names(spark, table):
        assert spark.table(table).where(partitions.in_partitions(["name"], [name])).select("name").distinct().count() == 1
    assert partitions.replace_partitions(spark, table, rows.limit(0), ["name"], path) == set()
