"""Layouts, summaries and alerts that have no reference SQL. Rows that aren't read from tables are made up for the tests."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trendlake.lake import Lake, new_run_folder
from trendlake.operators import tags
from trendlake.operators.profiles import merged_profiles
from trendlake.plans import marts
from trendlake.sources import tables
from trendlake.streaming import notifications


def ranks_hold(values, got, allowed):
    values = sorted(values)
    for p, value in got.items():
        exact = math.ceil(p / 100 * len(values))
        low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
        assert low - allowed(len(values)) <= exact <= high + allowed(len(values)), (p, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_of_all_loads(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    values = defaultdict(list)
    for row in tables.video_stats(spark, path).select("region", "views", "likes", "dislikes", "comment_count").collect():
        for column, value in list(row.asDict().items())[1:]:
            values[row.region, column].append(value)
    rows = marts.running_column_profiles(spark, path).collect()
    assert len(rows) == len(values)
    for r in rows:
        held = [v for v in values[r.region, r.column_name] if v is not None]
        assert (r.rows, r.nulls) == (len(values[r.region, r.column_name]), len(values[r.region, r.column_name]) - len(held))
        assert (r.min_value, r.max_value) == (min(held), max(held))
        ranks_hold(held, {50: r.p50, 90: r.p90, 99: r.p99}, lambda n: 1 + 0.02 * n)


def test_profiles_add_up_and_a_repeated_load_counts_once(spark):
    lake = Lake.for_run(spark, "profiles")
    lake.ensure_databases(spark)
    table, path = f"`{lake.cleansed_db}`.`p`", f"{lake.cleansed}/p"
    n = F.col("id")
    load = lambda start, day: spark.range(start, start + 60_000).select(
        F.lit("ca").alias("region"), F.lit(datetime(2021, 1, day)).alias("landed_at"), (n * n).alias("views"),
        F.lit(None).cast("bigint").alias("likes"), n.alias("dislikes"), F.when(n % 2 == 0, n).alias("comment_count"),
    )
    for start, day in ((0, 1), (60_000, 2), (120_000, 3), (60_000, 2)):
        marts.store_profiles(spark, load(start, day), table, path)
    got = {r.column_name: r for r in merged_profiles(spark.table(table)).collect()}
    assert {r.rows for r in got.values()} == {180_000} and got["comment_count"].nulls == 90_000
    assert list(got["likes"])[3:] == [180_000, None, None, None, None, None]
    for p, value in ((0.5, got["dislikes"].p50), (0.9, got["dislikes"].p90), (0.99, got["dislikes"].p99)):
        assert abs(value - p * 180_000) < 0.01 * 180_000


def test_frequent_tags_among_a_million_rare_ones(spark):
    """Tag t0 to t49 have 5,000 to 100 videos; 300,000 others have one."""
    common = spark.range(50).select(F.explode(F.sequence(F.lit(1), F.col("id") * 100 + 100)).alias("v"), F.concat(F.lit("t"), "id").alias("tag"))
    rare = spark.range(300_000).select(F.col("id").alias("v"), F.concat(F.lit("rare"), "id").alias("tag"))
    stats = common.unionByName(rare).select(F.lit("ca").alias("region"), F.col("v").cast("string").alias("video_id"), F.col("tag").alias("tags"))
    uses = 300_000 + sum(100 * (i + 1) for i in range(50))
    exact = {f"t{i}": 100 * (i + 1) for i in range(50)}
    got = {r.tag: r.approx_uses for r in tags.frequent_tags(stats, 0.001).collect()}
    assert {t for t, n in exact.items() if n >= 0.001 * uses} <= got.keys() <= {t for t, n in exact.items() if n >= 0.0005 * uses}
    assert all(abs(n - exact[t]) <= 0.0005 * uses for t, n in got.items())


def test_clustered_parts_are_even_and_narrow(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    rows = tables.video_stats(spark, path).where(F.col("region").isin("ca", "gb", "us"))
    held = Counter(r.region for r in rows.select("region").collect())
    parts = marts.cluster_region_files(spark, path).collect()
    assert Counter(r.region for r in parts) == dict.fromkeys(held, 16)
    for region, total in held.items():
        own = [r for r in parts if r.region == region]
        assert sum(r.rows for r in own) == total and max(r.rows for r in own) <= 2 * total / 16
        ids = [r[0] for r in rows.where(F.col("region") == region).select("video_id").distinct().dropna().collect()]
        days = {own_day for r in own for own_day in (r.min_date, r.max_date)}
        assert sum(r.min_video_id <= i <= r.max_video_id for i in ids for r in own) <= 8 * len(ids)
        assert sum(r.min_date <= d <= r.max_date for d in days for r in own) <= 8 * len(days)


def test_bucketed_table_joins_and_totals_without_moving_rows(spark, data_dir):
    path = f"{data_dir}/odd"
    stored = marts.bucket_statistics_by_video(spark, path).collect()
    raw = tables.video_stats(spark, path)
    assert Counter(tuple(r)[:-1] for r in stored) == Counter(tuple(r) for r in raw.collect())
    buckets = defaultdict(set)
    for r in stored:
        buckets[r.video_id].add(r.bucket)
    assert all(len(b) == 1 for b in buckets.values()) and set().union(*buckets.values()) == set(range(16))
    lake = Lake.for_run(spark, "buckets")
    lake.ensure_databases(spark)
    for name in ("a", "b"):
        marts.write_bucketed(raw, f"{lake.cleansed}/{name}", f"{lake.cleansed_db}.{name}")
    a, b = (spark.table(f"{lake.cleansed_db}.{name}") for name in ("a", "b"))
    totals = a.groupBy("video_id").agg(F.sum("views").alias("views"))
    joined = totals.join(b.hint("merge"), "video_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan


def test_files_are_reported_once_and_only_after_the_allowed_time(spark):
    run = new_run_folder(spark, "alerts")
    landed, events, output, checkpoint = (f"{run}/{name}" for name in ("landed", "events", "output", "checkpoint"))
    at = lambda hours: datetime(2021, 1, 1) + timedelta(hours=hours)
    body = lambda key, name="ObjectCreated:Put": f'{{"Records": [{{"eventName": "{name}", "s3": {{"object": {{"key": "{key}"}}}}}}]}}'
    waves = [
        ([("in+time", 1), ("at once", 2), ("on the dot", 3), ("late", 3), ("never", 4)], [("at%20once", 2), ("never", 3)]),
        ([("again", 20)], [("in%2Btime", 20), ("on the dot", 27)]),
        ([("again 2", 40)], [("late", 28), ("again", 30), ("again", 31), ("other", 41)]),
    ]
    reported = []
    for files, messages in waves:
        spark.createDataFrame([(n, at(h)) for n, h in files], notifications.FILE_SCHEMA).write.mode("append").parquet(landed)
        rows = [(f"{k}{h}", at(h), body(k)) for k, h in messages] + [(f"r{h}", at(h), body("never", "ObjectRemoved:Delete")) for _, h in messages]
        spark.createDataFrame(rows, notifications.EVENT_SCHEMA).write.mode("append").parquet(events)
        notifications.alert_unnotified_files(spark, landed, events, output, checkpoint)
        reported.append(sorted(r.file_path for r in notifications.reported_files(spark, output).collect()))
    assert reported == [[], [], ["late", "never"]]
    notifications.pass_time(spark, landed, events, "2021-02-01T00:00:00Z")
    for _ in range(2):
        notifications.alert_unnotified_files(spark, landed, events, output, checkpoint)
        final = {r.file_path: r for r in notifications.reported_files(spark, output).collect()}
        assert sorted(final) == ["again 2", "late", "never"] == sorted(r.file_path for r in notifications.reported_files(spark, output).collect())
    assert final["late"].due_at == at(27)
