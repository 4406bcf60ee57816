"""Operators that judge, tokenize or change single texts, on small made-up documents."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from trendlake.llm import bpe, packing, quality, rules, secrets, toxicity
from trendlake.llm.texts import from_texts

PROSE = "the river ran past old mills and quiet gardens while boats drifted slowly towards evening light "


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, very long and repeated texts, with extra columns named like results."""
    texts = [None, "", " \n\t ", "one", "Grüße, 漢字 🙂 don't", "word " * 60_000, "x" * 30_000, PROSE * 3, PROSE * 3, None]
    rows = [(min(i, 8), t, "keep", -1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double")


def test_operators_return_one_row_per_odd_row(odd_docs, vocabulary):
    model = toxicity.train(["bad idiot", "good day"] * 5, [1, 0] * 5)
    additive = quality.train(quality.described([PROSE, "$$ " * 50] * 20), np.array([1, 0] * 20))
    for result in (
        toxicity.score_toxicity(odd_docs, model),
        quality.score_quality(odd_docs, additive),
        rules.judge_quality(odd_docs),
        secrets.find_secrets(odd_docs),
        bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary),
    ):
        assert result.count() == 10
        assert len(set(result.columns)) == len(result.columns)
        assert result.where("source = 'keep'").count() == 10
    assert from_texts(odd_docs.limit(0), lambda t: [t], "copy string").count() == 0


def test_toxicity_learns_word_beginnings():
    good = [f"{PROSE} number {i}" for i in range(40)]
    bad = [f"{PROSE} zorgle{'abcdefgh'[i % 8]}" for i in range(30)]
    model = toxicity.train(good[:30] + bad, [0] * 30 + [1] * 30)
    assert model.score("what a zorglexy") > 0.5 > max(map(model.score, good[30:]))
    assert toxicity.train(["a"], [0]).score("a") < 0.01 < 0.99 < toxicity.train(["a"], [1]).score("")
    assert 0 <= toxicity.train([], []).score(None) < 0.01


def test_quality_tables_learn_features_and_pairs():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)  # neither feature alone tells
    model = quality.train(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9
    assert quality.train(x[:5], np.ones(5, int)).score(x).min() > 0.99


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", v)) and v in lines[:i] for i, v in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_rule_counts_equal_a_plain_count():
    rng, pack = random.Random(4), zstandard.ZstdCompressor(level=3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é", " ", "\n", "# ", "a b ", " "]) for _ in range(rng.randrange(60)))
        assert tuple(rules.judge(text, pack))[:5] == plain_counts(text)


def test_compression_bands():
    rng, pack = random.Random(5), zstandard.ZstdCompressor(level=3)
    words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(2, 9))) for _ in range(800)]
    prose = " ".join(rng.choice(words) for _ in range(3000))
    noise = " ".join("".join(rng.choice("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/") for _ in range(60)) for _ in range(200))
    loop = " ".join(" ".join(f"{w}{k % 7}" for w in words[:40]) for k in range(100))
    assert rules.judge(prose, pack).kept
    assert not rules.judge(noise, pack).kept and not rules.judge(noise, pack).base_failed
    assert not rules.judge(loop, pack).kept


def test_ids_equal_the_library_and_decode_back(vocabulary):
    rng = random.Random(6)
    signs = "ab' \n\t\r\x1c\x85\xa0 　é漢1٣.,!-'sllreve_🙂​"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(50))) for _ in range(2000)]
    texts += ["", "a" * 2000, " " * 500 + "x", "it's we'll", "<|endoftext|>"]
    codec = bpe.codec(vocabulary)
    ids = codec.cache.ids(texts)
    assert ids == [np.array(codec.library.encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert codec.decode(ids) == [t.encode() for t in texts]


def test_secrets_and_positions(spark):
    # Credentials here are made up for the test.
    key = "AKIA" + "Q7" * 10
    token = "".join(random.Random(8).choices(secrets.BASE62, k=40))
    text = f'é Password: "hunter22" and {key}, token=abc; id {"0f" * 12} then {token} plain_identifier_name_of_a_field_1'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "secret: token: abcdefg")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert found[2] == found[3] == []
    assert found[1] == [("assign", 'Password: "hunter22'), ("access", key), ("hex", "0f" * 12), ("random", token)]
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    mark = secrets.REDACTED
    assert clean[1] == f'é {mark}" and {mark}, token=abc; id {mark} then {mark} plain_identifier_name_of_a_field_1'
    assert clean[2] is None and clean[3] == "secret: token: abcdefg"


def test_random_parts_beside_known_forms_are_found(spark):
    # Credentials here are made up for the test.
    rng = random.Random(10)
    first, second = ("".join(rng.choices(secrets.BASE62, k=40)) for _ in range(2))
    hexes = ["".join(rng.choices(secrets.HEX_DIGITS, k=32)) for _ in range(2)]
    text = f"é see /{hexes[0]}/{first}/{hexes[1]}/short1/{hexes[0]}-{second} and {hexes[1]}/x"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = [(s.kind, text[s.start : s.end], s.value) for s in secrets.find_secrets(docs).first().spans]
    want = [("hex", hexes[0]), ("random", f"/{first}/"), ("hex", hexes[1]), ("hex", hexes[0]), ("random", f"-{second}"), ("hex", hexes[1])]
    assert spans == [(kind, value, value) for kind, value in want]
    mark = secrets.REDACTED
    assert secrets.redact(docs).first().text == f"é see /{mark}{mark}{mark}/short1/{mark}{mark} and {mark}/x"


def test_randomness_tests_tell_random_strings_from_names(spark):
    rng = random.Random(9)
    letters = {"hex": secrets.HEX_DIGITS, "62": secrets.BASE62, "64": secrets.BASE64}
    rows = [(kind, "".join(rng.choices(signs, k=rng.randrange(30, 80)))) for kind, signs in letters.items() for _ in range(400)]
    words = ["river", "field", "user", "account", "index", "v2", "config", "2024", "name", "path", "src", "main"]
    rows += [("name", "/".join(rng.choices(words, k=10))) for _ in range(400)]
    table = spark.createDataFrame(rows, "kind string, value string").select("kind", secrets.randomness(F.col("value")).alias("p"))
    low = {r.kind: r.share for r in table.groupBy("kind").agg(F.avg((F.col("p") < 0.05).cast("int")).alias("share")).collect()}
    assert max(low["hex"], low["62"], low["64"]) < 0.1 and low["name"] > 0.95


def test_packing_fills_sequences_without_gaps(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    many = odd_docs.unionByName(spark.range(100, 400).select(F.col("id").alias("doc_id"), F.repeat(F.lit(PROSE), (F.col("id") % 40).cast("int")).alias("text"), F.lit("").alias("source"), F.lit(0.0).alias("score")))
    rows = packing.pack(packing.cut_texts(many, path, 2)).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    fills = sorted(sum(n for _, n in pieces) for pieces in sequences.values())
    assert fills[0] + fills[1] > packing.CAPACITY  # no two sequences would fit in one
    ids = packing.pieces_of(path).ids([PROSE * 3])[0] + (2).to_bytes(4, "little")
    assert {r.ids_crc32 for r in rows if r.doc_id == 7} == {zlib.crc32(ids)}
    assert packing.pack(packing.cut_texts(many.limit(0), path, 2)).count() == 0


def test_slack_search_finds_the_fullest_combination():
    rng = random.Random(7)
    for _ in range(200):
        counts = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(5)}
        room = rng.randrange(0, 60)
        sums = {0}
        for n, c in counts.items():
            sums = {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fullest(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_long_words_are_cut_where_no_token_reaches_over(vocabulary):
    rng = random.Random(11)
    codec = bpe.codec(vocabulary)
    unspaced = "".join(rng.choice("漢字仮名交文日本語中華民国的一是不了人我在有他这") for _ in range(3_000))
    thai = "".join(chr(rng.randrange(0xE01, 0xE2F)) for _ in range(2_000))
    signs = "-=" * 300 + "¡" * 300
    parts = codec.independent_parts(unspaced.encode())
    assert b"".join(parts) == unspaced.encode() and max(map(len, parts)) < bpe.LONGEST
    texts = [unspaced, thai, signs, "ab" * 1_000, unspaced + " " + thai]
    assert codec.cache.ids(texts) == [np.array(codec.library.encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert max(map(len, codec.words)) <= bpe.LONGEST and all(len(p) <= codec.cache.LONGEST for p in codec.cache.first)


def test_quality_learns_a_rule_over_two_yes_or_no_features():
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (4000, 3)).astype(float)
    y = (x[:, 0] != x[:, 1]).astype(int)
    assert ((quality.train(x[:3000], y[:3000]).score(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.99


def test_letters_alone_can_be_secrets_and_words_are_not(spark):
    # Credentials here are made up for the test.
    rng = random.Random(12)
    keys = ["".join(rng.choices(secrets.LETTERS, k=40)) for _ in range(30)]
    words = ["".join(rng.choices(["verant", "wortung", "gesell", "schaft", "donau", "dampf", "schiff", "fahrt", "rechts"], k=5)) for _ in range(300)]
    docs = spark.createDataFrame([(1, " ".join(keys)), (2, " ".join(words))], "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in secrets.find_secrets(docs).collect()}
    assert found[1] >= 25 and found[2] <= 6


def test_a_text_full_of_keys_is_redacted(spark):
    # Credentials here are made up for the test.
    rng = random.Random(13)
    text = " and ".join("".join(rng.choices(secrets.HEX_DIGITS, k=32)) for _ in range(10_000))
    redacted = secrets.redact(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert redacted == " and ".join([secrets.REDACTED] * 10_000)
