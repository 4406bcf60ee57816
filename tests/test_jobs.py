"""Jobs that write layers, and reports without reference SQL, checked by brute force."""

import glob
import math
import os
from collections import defaultdict
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from trendlake.operators import models
from trendlake.plans import  learning, merges, notifications, reports


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.01"


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("video_stats", "stat_files", "category_docs", "object_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _counts(df, key="region"):
    return dict((r[0], r[1]) for r in df.groupBy(key).count().collect())


def test_approx_distinct_within_five_percent(spark, small):
    got = {(r.region, r.month): r.approx_videos for r in reports.approx_distinct_videos(spark, small).collect()}
    exact = {(r.region, r.month): r.n for r in reports.trending.with_day(spark.read.parquet(f"{small}/video_stats.parquet"))
             .where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
             .groupBy("region", F.date_format("day", "yyyy-MM").alias("month")).agg(F.count_distinct("video_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_percentiles_within_rank_error(spark, small):
    approx = {r.category_id: r for r in reports.approx_views_percentiles_by_category(spark, small).collect()}
    values = defaultdict(list)
    for r in reports.trending._videos_by_category(spark.read.parquet(f"{small}/video_stats.parquet")).collect():
        values[r.category_id].append(r.value)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        for p, v in ((50, approx[cat].p50), (90, approx[cat].p90), (99, approx[cat].p99)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_frequent_tags_bounds(spark, small):
    got = {(r.region, r.tag): r.approx_uses for r in reports.approx_frequent_tags(spark, small).collect()}
    from trendlake.functions.tags import video_tags

    uses = video_tags(spark.read.parquet(f"{small}/video_stats.parquet")).groupBy("region", "tag").count().collect()
    totals = defaultdict(int)
    for r in uses:
        totals[r.region] += r["count"]
    for r in uses:
        u = totals[r.region]
        if r["count"] >= 0.001 * u:
            assert abs(got[(r.region, r.tag)] - r["count"]) <= 0.0005 * u
        if r["count"] < 0.0005 * u:
            assert (r.region, r.tag) not in got


def test_tag_components_match_union_find(spark, small):
    from trendlake.operators.tags import tag_pairs

    edges = [(r.tag_a, r.tag_b) for r in tag_pairs(spark.read.parquet(f"{small}/video_stats.parquet"), 3).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for t in parent:
        members[find(t)].append(t)
    want = {t: (min(ms), len(ms)) for ms in members.values() for t in ms}
    got = {r.tag: (r.component, r.component_size) for r in reports.tag_topic_components(spark, small).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_upsert_keeps_the_newest_row_per_key(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    stats = spark.read.parquet(f"{folder}/video_stats.parquet").where(F.col("video_id").isNotNull())
    keys = stats.select("region", "video_id", "trending_date").distinct().count()
    merged = merges.upsert_daily_statistics(spark, folder)
    assert merged.count() == keys
    newest = stats.groupBy("region", "video_id", "trending_date").agg(F.max("landed_at").alias("t"))
    same_key = (
        merged["region"].eqNullSafe(newest["region"])
        & merged["video_id"].eqNullSafe(newest["video_id"])
        & merged["trending_date"].eqNullSafe(newest["trending_date"])
    )
    joined = merged.join(newest, same_key)
    assert joined.count() == keys
    assert joined.where(F.col("landed_at") != F.col("t")).count() == 0


def test_a_load_shuffles_only_what_it_brings(spark, monkeypatch):
    """Stored rows that a load leaves alone are copied by the tasks that read them. The rows are made up for the test."""
    from trendlake.lake import Lake
    from trendlake.schemas import VIDEO_STATS_SCHEMA
    from trendlake.sinks import writers

    def load(*rows):
        named = [{"region": "ca", "video_id": v, "trending_date": d, "views": n, "landed_at": datetime(2020, 1, t)} for v, d, n, t in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in VIDEO_STATS_SCHEMA.names) for r in named], VIDEO_STATS_SCHEMA)

    plans, write = [], writers._writer
    monkeypatch.setattr(writers, "_writer", lambda df, *a: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *a))
    lake = Lake.for_run(spark, "merge")
    lake.ensure_databases(spark)
    table, path = f"`{lake.cleansed_db}`.`t`", f"{lake.cleansed}/t"
    merges.apply_load(spark, table, path, load(("a", "20.01.01", 1, 1), ("b", None, 1, 1), ("b", None, 3, 1), ("b", None, None, 1), ("c", "20.01.01", 5, 3)))
    second = load(("b", None, 2, 2), ("c", "20.01.01", 9, 2), ("d", "20.01.01", 1, 2), ("d", "20.01.01", 1, 2))
    for _ in range(2):
        merges.apply_load(spark, table, path, second)
        assert sorted((r.video_id, r.trending_date, r.views) for r in spark.table(table).collect()) == [
            ("a", "20.01.01", 1), ("b", None, 2), ("c", "20.01.01", 5), ("d", "20.01.01", 1),
        ]
        assert plans[-1].startswith("Union") and plans[-1].count("RebalancePartitions") == 1


def test_notifications_count_every_record_once(spark, small):
    routed = notifications.route_object_notifications(spark, small)
    assert routed.select("message_id", "record_index").distinct().count() == routed.count()
    n_records = _duck(small, """SELECT sum(json_array_length(json_extract(body, '$.Records'))) FROM
        (SELECT message_id, first(body) body FROM object_events GROUP BY 1) WHERE json_valid(body)""")[0][0]
    assert routed.count() == n_records


def test_forecast_beats_naive_on_held_out_videos(spark, small):
    fc = learning.forecast_next_day_views(spark, small)
    stats = spark.read.parquet(f"{small}/video_stats.parquet")
    vd = models.video_days(stats).where(F.col("views").isNotNull())
    actual = vd.select("region", "video_id", F.col("day").alias("target_date"), F.col("views").alias("actual"))
    naive = vd.select("region", "video_id", F.date_add("day", 1).alias("target_date"), F.col("views").alias("naive"))
    e = fc.join(actual, ["region", "video_id", "target_date"]).join(naive, ["region", "video_id", "target_date"]).where("actual > 0")
    assert e.count() == fc.count()
    err = F.abs(F.col("predicted_views") - F.col("actual")) / F.col("actual")
    naive_err = F.abs(F.col("naive") - F.col("actual")) / F.col("actual")
    m, n = e.select(F.median(err), F.median(naive_err)).first()
    assert m <= 0.2 and m < n


@pytest.mark.parametrize("name", ["current_regional_categories", "category_history", "video_dimension"])
def test_snapshot_merges_equal_direct_state(spark, data_dir, name):
    from collections import Counter

    folder = f"{data_dir}/odd"
    merged = Counter(tuple(r) for r in getattr(merges, name)(spark, folder).collect())
    direct = Counter(tuple(r) for r in getattr(reports, name)(spark, folder).collect())
    assert merged == direct


def _python_parse(folder):
    """Independent reading of the landed CSV files with Python's csv module."""
    import csv
    import io
    import re

    import pyarrow.parquet as pq

    from trendlake.schemas import STATISTICS_FIELDS

    integer = re.compile(r"-?[0-9]+")
    rows = []
    table = pq.read_table(f"{folder}/stat_files.parquet", columns=["file_path", "content"]).to_pylist()
    for f in table:
        if not f["file_path"].endswith(".csv"):
            continue
        text = f["content"].decode("utf-8", "replace")
        text = text[1:] if text.startswith("\ufeff") else text
        m = re.search(r"(?:^|/)region=([^/]*)/", f["file_path"])
        for record in list(csv.reader(io.StringIO(text, newline="")))[1:]:
            if len(record) != 16:
                continue
            typed, ok = [], True
            for value, (name, kind) in zip(record, STATISTICS_FIELDS):
                if kind == "bigint":
                    if value == "":
                        typed.append(None)
                    elif integer.fullmatch(value) and -(2**63) <= int(value) < 2**63:
                        typed.append(int(value))
                    else:
                        ok = False
                elif kind == "boolean":
                    if value.lower() not in ("true", "false"):
                        ok = False
                    typed.append(value.lower() == "true")
                else:
                    typed.append(value)
            if ok:
                rows.append(tuple(typed) + (m.group(1) if m else None, f["file_path"]))
    return rows


@pytest.mark.parametrize(("large_tag_set", "slice_videos"), [(0, 10_000), (3, 10_000), (3, 2), (10, 3)])
def test_tag_pairs_exact_when_videos_count_as_large(spark, data_dir, large_tag_set, slice_videos):
    import compare
    from trendlake.operators.tags import tag_pairs
    from trendlake.plans import sql as reference_sql

    path = f"{data_dir}/sf0.01"
    got = compare.spark_rows(tag_pairs(spark.read.parquet(f"{path}/video_stats.parquet"), 5, large_tag_set, slice_videos))
    want = compare.duckdb_rows(path, reference_sql.reference_sql("tag_cooccurrence_pairs"))
    assert compare.diff(got, want) is None, compare.diff(got, want)


def test_tag_pairs_are_counted_once_with_null_and_repeated_rows(spark):
    from trendlake.operators.tags import tag_pairs

    rows = [("v1", "a|b"), ("v2", "b|a|c"), ("v3", '"A"|b'), ("v3", '"A"|b'), (None, "a|b"), ("v4", None), ("v5", "[none]"), ("v6", "a||b")]
    rows += [(f"large{i}", "a|b|c|d") for i in range(2)] + [("large2", "c|d"), ("large2", "a|e")]
    df = spark.createDataFrame([("ca", *r) for r in rows], "region string, video_id string, tags string")
    pairs = tag_pairs(df, 2, large_tag_set=3)
    want = {("a", "b"): 6, ("a", "c"): 4, ("b", "c"): 3, ("a", "d"): 3, ("b", "d"): 2, ("c", "d"): 3}
    assert sorted(pairs.collect()) == sorted((*pair, n) for pair, n in want.items())
    # The pairs of ordinary videos are stored: what is left to do doesn't make them again.
    assert "collect_list" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_category_prediction_beats_majority_on_held_out_videos(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    stats = spark.read.parquet(f"{path}/video_stats.parquet")
    labels = models.example_labels(stats)
    held_out = labels.where(models.is_held_out("video_id"))
    train = labels.where(~models.is_held_out("video_id"))
    predicted = learning.predict_category_from_text(spark, path)
    assert predicted.count() == held_out.count()
    seen = {r.label for r in train.select("label").distinct().collect()}
    assert {r.predicted_category_id for r in predicted.select("predicted_category_id").distinct().collect()} <= seen
    majority = train.groupBy("label").count().orderBy(F.desc("count"), "label").first()["label"]
    scored = predicted.join(held_out, ["region", "video_id"])
    accuracy = scored.select(F.avg((F.col("predicted_category_id") == F.col("label")).cast("double"))).first()[0]
    baseline = held_out.select(F.avg((F.col("label") == majority).cast("double"))).first()[0]
    assert accuracy >= 0.5 and accuracy >= baseline + 0.15


def test_engagement_segments_cover_each_video_once(spark, small):
    seg = learning.engagement_segments(spark, small)
    rows = seg.collect()
    keys = {(r.region, r.video_id) for r in rows}
    assert len(keys) == len(rows)
    want = _duck(small, """SELECT count(*) FROM (SELECT region, video_id FROM video_stats WHERE video_id IS NOT NULL
                          GROUP BY ALL HAVING sum(views) > 0)""")[0][0]
    assert len(rows) == want
    assert {r.segment for r in rows} == set(range(4))


def test_engagement_outliers_against_brute_force(spark):
    import statistics

    from trendlake.operators.trending import engagement_outliers

    schema = "region string, video_id string, category_id bigint, views bigint, likes bigint, ratings_disabled boolean"
    rows = [("us", f"v{i:02d}", 10, 1000, 10 + i % 3, False) for i in range(30)]
    rows += [
        ("us", "hot", 10, 1000, 500, False),
        ("us", "hot", 10, 400, 1, False),  # an earlier day: the peak row counts
        ("us", "off", 10, 1000, 0, True),  # ratings disabled: left out
        ("us", "nul", 10, 1000, None, False),
        ("us", "zero", 10, 0, 0, False),
        ("gb", "few", 10, 1000, 900, False),  # a group below the minimum size
        ("us", None, 10, 1000, 900, False),
    ]
    got = {(r.region, r.video_id): r.z_score for r in engagement_outliers(spark.createDataFrame(rows, schema)).collect()}
    peak = {}
    for region, vid, cat, views, likes, disabled in rows:
        if vid is None or views <= 0 or likes is None or disabled:
            continue
        peak[(region, vid)] = max(peak.get((region, vid), (0, 0)), (views, likes))
    ratios = {k: likes / views for k, (views, likes) in peak.items() if k[0] == "us"}
    mean, sd = statistics.fmean(ratios.values()), statistics.pstdev(ratios.values())
    want = {k: (r - mean) / sd for k, r in ratios.items() if abs(r - mean) / sd >= 3}
    assert set(got) == set(want) == {("us", "hot")}
    assert abs(got[("us", "hot")] - want[("us", "hot")]) < 1e-9


def test_region_overlap_against_brute_force(spark):
    from itertools import combinations

    from trendlake.operators.trending import region_overlap

    rows = [
        ("ca", "aaaaaaaaaaa", "20.01.02"),
        ("ca", "aaaaaaaaaaa", "20.01.02"),  # repeated row
        ("us", "aaaaaaaaaaa", "20.03.02"),
        ("gb", "aaaaaaaaaaa", "20.01.02"),
        ("ca", "bbbbbbbbbbb", "20.05.02"),
        ("us", "bbbbbbbbbbb", "20.04.02"),
        ("us", "bbbbbbbbbbb", "2020-02-01"),  # unparseable day: left out
        ("us", "ccccccccccc", "20.04.02"),
        ("ca", "#NAME?", "20.04.02"),  # malformed ids: left out
        ("us", "#NAME?", "20.04.02"),
        ("gb", None, "20.04.02"),
    ]
    df = spark.createDataFrame(rows, "region string, video_id string, trending_date string")
    got = {(r.region_a, r.region_b): (r.videos_a, r.videos_b, r.shared_videos, r.first_in_a, r.first_in_b, r.same_day)
           for r in region_overlap(df).collect()}
    first = {}
    for region, vid, day in rows:
        if vid is None or len(vid) != 11 or "-" in day:
            continue
        key = (region, vid)
        d = (day[:2], day[6:8], day[3:5])  # yy.dd.MM → (yy, MM, dd)
        first[key] = min(first.get(key, d), d)
    regions = sorted({r for r, _ in first})
    vids = {r: {v for rr, v in first if rr == r} for r in regions}
    want = {}
    for a, b in combinations(regions, 2):
        both = vids[a] & vids[b]
        if both:
            fa = [first[(a, v)] for v in both]
            fb = [first[(b, v)] for v in both]
            want[(a, b)] = (len(vids[a]), len(vids[b]), len(both),
                            sum(x < y for x, y in zip(fa, fb)), sum(y < x for x, y in zip(fa, fb)),
                            sum(x == y for x, y in zip(fa, fb)))
    assert got == want


def test_channel_monthly_momentum_spellings_and_gaps(spark):
    from trendlake.operators.trending import channel_monthly_momentum

    rows = [
        ("us", "aaaaaaaaaaa", " Nightly Cast ", "20.05.01"),
        ("us", "aaaaaaaaaaa", "NIGHTLY CAST", "20.06.01"),
        ("us", "aaaaaaaaaaa", "Nightly Cast", "20.06.01"),  # the same video-day under another spelling
        ("us", "bbbbbbbbbbb", "Nightly Cast", "20.07.01"),
        ("us", "bbbbbbbbbbb", "Nightly Cast", "20.07.03"),  # March: February had nothing
        ("us", "ccccccccccc", "Nightly Cast", "2020-04-01"),  # unparseable day: left out
        ("us", "ccccccccccc", None, "20.08.04"),
    ]
    df = spark.createDataFrame(rows, "region string, video_id string, channel_title string, trending_date string")
    got = sorted((str(r.month), r.videos, r.video_days, r.previous_video_days, r.video_days_change)
                 for r in channel_monthly_momentum(df).collect())
    # January: aaaaaaaaaaa on the 5th and 6th, bbbbbbbbbbb on the 7th.
    assert got == [("2020-01-01", 2, 3, 0, 3), ("2020-03-01", 1, 1, 0, 1)]


def test_file_notification_latency_on_built_messages(spark):
    import datetime as dt
    import json

    from trendlake.plans.notifications import file_notification_latency

    def message(*records):
        # Made-up notification bodies for the test.
        return json.dumps({"Records": [
            {"eventName": name, "eventTime": "2020-06-01T00:00:00.000Z",
             "s3": {"bucket": {"name": "lake"}, "object": {"key": key, "size": 1, "sequencer": "0"}}}
            for name, key in records
        ]})

    t0 = dt.datetime(2020, 6, 1, 10, 0, 0)
    files = spark.createDataFrame(
        [
            ("raw_statistics/region=ca/CA one.csv", t0),
            ("raw_statistics/region=ca/CA one.csv", t0 + dt.timedelta(hours=5)),  # landed again later
            ("raw_statistics/region=ca/CAé.csv", t0),
            ("raw_statistics/region=ca/never.csv", t0),
            ("raw_statistics/region=us/early.csv", t0),
            ("loose.txt", t0),
        ],
        "file_path string, landed_at timestamp",
    )
    events = spark.createDataFrame(
        [
            ("m1", t0 + dt.timedelta(seconds=30), message(("ObjectCreated:Put", "raw_statistics/region%3Dca/CA+one.csv"))),
            ("m1", t0 + dt.timedelta(hours=3), message(("ObjectCreated:Put", "raw_statistics/region%3Dca/CA+one.csv"))),
            ("m2", t0 + dt.timedelta(hours=2), message(("ObjectRemoved:Delete", "raw_statistics/region%3Dca/never.csv"),
                                                       ("ObjectCreated:Put", "raw_statistics/region%3Dca/CA%C3%A9.csv"))),
            ("m3", t0 - dt.timedelta(seconds=10), message(("ObjectCreated:Put", "raw_statistics/region%3Dus/early.csv"))),
            ("m4", t0, "not json"),
        ],
        "message_id string, received_at timestamp, body string",
    )
    got = {r.region: (r.files, r.notified_files, r.unnotified_files, r.avg_latency_seconds, r.max_latency_seconds,
                      r.notified_after_hour)
           for r in file_notification_latency(files, events).collect()}
    assert got == {
        "ca": (3, 2, 1, (30 + 7200) / 2, 7200.0, 1),
        "us": (1, 1, 0, -10.0, -10.0, 0),
        None: (1, 0, 1, None, None, 0),
    }


def test_category_drift_skips_unknown_days_and_bad_ids(spark):
    from trendlake.operators.trending import category_drift_videos

    rows = [
        ("us", "aaaaaaaaaaa", "20.01.02", 10),
        ("us", "aaaaaaaaaaa", "20.01.02", 10),  # repeated row
        ("us", "aaaaaaaaaaa", "20.02.02", None),  # unknown category: compared across
        ("us", "aaaaaaaaaaa", "20.03.02", 24),
        ("us", "aaaaaaaaaaa", "20.04.02", 24),
        ("us", "aaaaaaaaaaa", "20.05.02", 10),
        ("ca", "aaaaaaaaaaa", "20.05.02", 24),  # another region: its own history
        ("us", "#NAME?", "20.01.02", 10),
        ("us", "#NAME?", "20.02.02", 24),
    ]
    df = spark.createDataFrame(rows, "region string, video_id string, trending_date string, category_id bigint")
    got = sorted((r.region, str(r.previous_day), str(r.day), r.previous_category_id, r.category_id)
                 for r in category_drift_videos(df).collect())
    assert got == [
        ("us", "2020-02-01", "2020-02-03", 10, 24),
        ("us", "2020-02-04", "2020-02-05", 24, 10),
    ]
