"""Column expressions and per-file helpers on small rows built here."""

import datetime as dt
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st

from trendlake.functions.dates import publish_instant, trending_day, utc_date
from trendlake.functions.tags import tag_list
from trendlake.functions.text import channel_key, decode_object_key, region_folder, replacement_count


def test_trending_day_parses_only_real_yy_dd_mm(spark):
    df = spark.createDataFrame([("20.03.02",), ("20.30.02",), ("2020-02-03",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(trending_day("t")).collect()]
    assert got == [dt.date(2020, 2, 3), None, None, None, None]


def test_publish_instant_and_utc_date(spark):
    df = spark.createDataFrame([("2020-01-28T13:26:19.000Z",), ("2020-01-28 13:26:19",), ("2020-13-28T13:26:19.000Z",)], "p string")
    got = [r[0] for r in df.select(publish_instant("p").isNotNull()).collect()]
    assert got == [True, False, False]
    ts = spark.createDataFrame([(dt.datetime(2020, 2, 2, 23, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(utc_date("t")).first()[0] == dt.date(2020, 2, 2)


def test_tag_list_normalises_pieces(spark):
    # made-up tags for the test, including padding, case, quotes and empties
    df = spark.createDataFrame([('"Zo Kipina"| "Real" |""|[none]|"[NONE]"|x"y|"',), ("[none]",)], "tags string")
    got = [r[0] for r in df.select(tag_list("tags")).collect()]
    # quotes come off before outer spaces, so ' "Real" ' keeps its quotes
    assert got == [["zo kipina", '"real"', 'x"y', '"'], []]


def test_channel_key_ignores_case_and_outer_space(spark):
    df = spark.createDataFrame([("  Harbor Studio ",), ("HARBOR STUDIO",), ("Harbor  Studio",)], "c string")
    assert [r[0] for r in df.select(channel_key("c")).collect()] == ["harbor studio", "harbor studio", "harbor  studio"]


def test_decode_object_key_examples(spark):
    # made-up object keys for the test, one with a deliberately invalid escape
    df = spark.createDataFrame([("region%3Dca/a+b%2Bc",), ("100%",), ("caf%C3%A9%zz",), ("bad%FF",)], "k string")
    got = [r[0] for r in df.select(decode_object_key("k")).collect()]
    assert got == ["region=ca/a b+c", "100%", "café%zz", "bad\ufffd"]


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8"), max_size=20))
def test_decode_object_key_round_trips_form_encoding(spark, text):
    key = urllib.parse.quote_plus(text, safe="/")
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(decode_object_key("k")).first()[0] == urllib.parse.unquote_plus(key)


def test_region_folder(spark):
    df = spark.createDataFrame([("raw_statistics/region=ca/CAvideos.csv",), ("raw_statistics/_SUCCESS",)], "p string")
    assert [r[0] for r in df.select(region_folder("p")).collect()] == ["ca", None]


def test_replacement_count_matches_python_decoding(spark):
    # made-up byte strings for the test, some deliberately invalid UTF-8
    samples = [b"plain", b"ab\xff\xfecd", "already \ufffd here".encode() + b"\xe2\x82", b"\xf0\x9f\x98", b""]
    df = spark.createDataFrame([(bytearray(s),) for s in samples], "c binary")
    got = [r[0] for r in df.select(replacement_count("c")).collect()]
    want = [s.decode("utf-8", "replace").count("\ufffd") - s.count("\ufffd".encode()) for s in samples]
    assert got == want
