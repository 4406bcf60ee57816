"""Category document validation and flattening on small documents built here."""

import datetime as dt

import pytest
from trendlake.sources.documents import document_items, validate_documents

ITEM = '{"kind":"k","etag":"\\"e\\"","id":"%s","snippet":{"channelId":"c","title":"%s","assignable":%s}}'


def doc(*items):
    return '{"kind":"list","etag":"x","items":[%s]}\n' % ",".join(ITEM % i for i in items)


@pytest.fixture()
def docs(spark):
    # made-up lookup documents for the test: valid, a note, truncated, empty,
    # non-digit and numeric ids, and a later snapshot with a repeated id
    rows = [
        ("a/US_category_id.json", "us", "2020-01-01 00:00:00", doc(("1", "Film", "true"), ("2", "Cars", "false"))),
        ("a/note.txt", None, "2020-01-01 00:00:00", "not a document"),
        ("a/FR_category_id.json", "fr", "2020-01-01 00:00:00", doc(("1", "Film", "true"))[:30]),
        ("a/KR_category_id.json", "kr", "2020-01-01 00:00:00", '{"kind":"list","items":[]}'),
        ("a/DE_category_id.json", "de", "2020-01-01 00:00:00", doc(("x1", "Film", "true"))),
        ("a/IN_category_id.json", "in", "2020-01-01 00:00:00", '{"items":[{"id":5}]}'),
        ("b/US_category_id.json", "us", "2020-02-01 00:00:00", doc(("1", "Movies", "true"), ("1", "Films", "true"), ("3", "Pets", "true"))),
    ]
    return spark.createDataFrame(rows, "file_path string, region string, fetched_at string, body string").selectExpr(
        "file_path", "region", "cast(fetched_at as timestamp) as fetched_at", "body"
    )


def test_validate_statuses(docs):
    got = {r.file_path: (r.status, r["items"], r.duplicate_ids) for r in validate_documents(docs).collect()}
    assert got == {
        "a/US_category_id.json": ("ok", 2, 0),
        "a/note.txt": ("not_json_name", None, None),
        "a/FR_category_id.json": ("invalid_json", None, None),
        "a/KR_category_id.json": ("no_items", 0, None),
        "a/DE_category_id.json": ("bad_id", 1, 0),
        "a/IN_category_id.json": ("bad_id", 1, 0),
        "b/US_category_id.json": ("ok", 3, 1),
    }


def test_items_keep_etag_quotes_and_repeats(docs):
    rows = document_items(docs, keep=["file_path"]).collect()
    assert len(rows) == 5
    assert {r.etag for r in rows} == {'"e"'}
    assert sorted((r.file_path, r.id, r.snippet_title) for r in rows)[-2:] == [
        ("b/US_category_id.json", 1, "Movies"),
        ("b/US_category_id.json", 3, "Pets"),
    ]


def _changes_by_brute_force(rows):
    """The snapshot changes computed row by row in Python."""
    snaps = {}
    for region, t, cid, title, flag in rows:
        cur = snaps.setdefault(region, {}).setdefault(t, {})
        if cid not in cur or (title, flag) < cur[cid]:
            cur[cid] = (title, flag)
    out = set()
    for region, by_time in snaps.items():
        previous, prev_t = {}, None
        for t in sorted(by_time):
            now = by_time[t]
            for cid in now.keys() | previous.keys():
                if cid not in previous:
                    change = "added"
                elif cid not in now:
                    change = "removed"
                elif now[cid][0] != previous[cid][0]:
                    change = "retitled"
                elif now[cid][1] != previous[cid][1]:
                    change = "reflagged"
                else:
                    continue
                out.add((region, t, prev_t, cid, change))
            previous, prev_t = now, t
    return out
