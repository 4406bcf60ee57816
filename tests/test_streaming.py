"""Streaming jobs on small waves of rows built here: ordering, late repeats, restarts."""

import datetime as dt


from trendlake.lake import new_run_folder
from trendlake.schemas import VIDEO_STATS_SCHEMA
from trendlake.streaming import statistics as streams

UTC = dt.timezone.utc


def _row(region, video, day, views, landed_hour, title="t"):
    # made-up statistics rows for the test
    return (
        video, day, title, "chan", 10, "2020-01-01T00:00:00.000Z", "[none]", views, 1, 0, 0, "x",
        False, False, False, "d", region, dt.datetime(2020, 3, 1, landed_hour, tzinfo=UTC),
    )


def _land(spark, landing, rows):
    spark.createDataFrame(rows, VIDEO_STATS_SCHEMA).write.mode("append").parquet(landing)


def test_first_arrivals_keep_the_earliest_row_and_ignore_late_repeats(spark):
    run = new_run_folder(spark, "test_first_arrivals")
    landing, output, checkpoint = f"{run}/landing", f"{run}/out", f"{run}/ck"
    # First wave: the same key twice in one batch, the later landing first in the file.
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 5, 9), _row("ca", "AAAAAAAAAAA", "20.01.03", 3, 7),
                           _row("gb", "BBBBBBBBBBB", "20.01.03", 8, 8)])
    streams.first_arrival_dedupe(spark, landing, output, checkpoint)
    # Second wave: a late repeat of a known key and one new key.
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 1, 1), _row("us", "CCCCCCCCCCC", "20.02.03", 2, 10)])
    streams.first_arrival_dedupe(spark, landing, output, checkpoint)
    streams.first_arrival_dedupe(spark, landing, output, checkpoint)  # nothing new
    got = sorted((r.region, r.video_id, r.views) for r in streams.emitted_first_arrivals(spark, output).collect())
    assert got == [("ca", "AAAAAAAAAAA", 3), ("gb", "BBBBBBBBBBB", 8), ("us", "CCCCCCCCCCC", 2)]


def test_incremental_load_resumes_without_repeating(spark):
    run = new_run_folder(spark, "test_incremental")
    landing, output, checkpoint = f"{run}/landing", f"{run}/out", f"{run}/ck"
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 5, 9), _row("de", "DDDDDDDDDDD", "20.01.03", 5, 9)])
    streams.load_incremental(spark, landing, output, checkpoint)
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 5, 9), _row("us", "EEEEEEEEEEE", "20.01.03", 5, 9)])
    streams.load_incremental(spark, landing, output, checkpoint)
    streams.load_incremental(spark, landing, output, checkpoint)
    got = sorted((r.region, r.video_id) for r in spark.read.parquet(output).collect())
    assert got == [("ca", "AAAAAAAAAAA"), ("ca", "AAAAAAAAAAA"), ("us", "EEEEEEEEEEE")]


def test_running_totals_after_restarts(spark):
    run = new_run_folder(spark, "test_totals")
    landing, output, checkpoint = f"{run}/landing", f"{run}/out", f"{run}/ck"
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 10, 9), _row("ca", "BBBBBBBBBBB", "20.01.03", 0, 9)])
    streams.regional_engagement_totals(spark, landing, output, checkpoint)
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.04", 30, 10), _row("gb", "CCCCCCCCCCC", "20.01.04", 0, 10)])
    streams.regional_engagement_totals(spark, landing, output, checkpoint)
    got = {r.region: (r.rows, r.total_views, r.total_likes, r.likes_per_view) for r in streams.current_regional_totals(spark, output).collect()}
    assert got == {"ca": (3, 40, 3, 3 / 40), "gb": (1, 0, 1, None)}


def test_state_partitions_apply_to_the_query_only(spark):
    run = new_run_folder(spark, "test_state_partitions")
    landing, output, checkpoint = f"{run}/landing", f"{run}/out", f"{run}/ck"
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 5, 9)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    streams.regional_engagement_totals(spark, landing, output, checkpoint, partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    import glob

    state_dirs = glob.glob(f"{checkpoint.replace('file:', '')}/state/0/*")
    assert sorted(int(d.rsplit("/", 1)[1]) for d in state_dirs if d.rsplit("/", 1)[1].isdigit()) == [0, 1, 2]


def test_replayed_batch_emits_the_same_first_arrivals(spark):
    import glob
    import os

    run = new_run_folder(spark, "test_replay")
    landing, output, checkpoint = f"{run}/landing", f"{run}/out", f"{run}/ck"
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 5, 9), _row("ca", "FFFFFFFFFFF", None, 4, 9)])
    streams.first_arrival_dedupe(spark, landing, output, checkpoint)
    _land(spark, landing, [_row("ca", "AAAAAAAAAAA", "20.01.03", 7, 1), _row("ca", "FFFFFFFFFFF", None, 6, 10), _row("us", "CCCCCCCCCCC", "20.02.03", 2, 10)])
    streams.first_arrival_dedupe(spark, landing, output, checkpoint)
    want = [("ca", "AAAAAAAAAAA", 5), ("ca", "FFFFFFFFFFF", 4), ("us", "CCCCCCCCCCC", 2)]
    rows = lambda: sorted((r.region, r.video_id, r.views) for r in streams.emitted_first_arrivals(spark, output).collect())
    assert rows() == want
    # Without its commit mark the last batch runs again, as after a stop.
    commits = glob.glob(f"{checkpoint.removeprefix('file:')}/commits/*1")
    assert commits
    for path in commits + glob.glob(f"{checkpoint.removeprefix('file:')}/commits/.1.crc"):
        os.remove(path)
    streams.first_arrival_dedupe(spark, landing, output, checkpoint)
    assert rows() == want
    assert not os.path.exists(f"{checkpoint.removeprefix('file:')}/state")
