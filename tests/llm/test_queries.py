"""The queries over whole tables, each column compared with a plain computation of it."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlake.llm import queries

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/{FOLDER}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


@pytest.mark.parametrize(("query", "label", "divisor", "rest"), [("score_toxicity", "toxic", 5, 0), ("score_quality", "quality", 3, 1)])
def test_held_out_labels_are_predicted(spark, data_dir, texts, query, label, divisor, rest):
    folder = f"{data_dir}/sf0.01"
    rows = by_id(getattr(queries, query)(spark, folder))
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % divisor == rest) for i, r in rows.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label).dropna().collect()
    hits = [rows[i].predicted == value for i, value in labels if rows[i].held_out]
    assert len(hits) > 20 and np.mean(hits) > 0.9


def known_secrets(text):
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII) if len(m.group(1)) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24])


def test_known_secrets_and_their_digests(spark, data_dir, texts):
    rows = by_id(queries.scan_secrets(spark, f"{data_dir}/{FOLDER}"))
    for i, text in texts.items():
        spans = known_secrets(text)
        places = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        counts = [sum(s[3] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == counts
        assert rows[i].base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert set(places) <= set(rows[i].spans.split(","))


def test_pieces_are_those_of_the_tokenizer(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = {}, {}
    for r in queries.pack_documents(spark, f"{data_dir}/{FOLDER}").collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID], 0
        for number, r in enumerate(sorted(pieces.pop(i), key=lambda r: r.piece)):
            data = np.array(ids[at : at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (number, at, zlib.crc32(data))
            assert r.length == 1024 or number == 0
            at += r.length
        assert at == len(ids)
    assert not pieces
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)])]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024


def test_decoded_texts_are_the_texts(spark, data_dir, texts):
    rows = by_id(queries.encode_and_decode(spark, f"{data_dir}/{FOLDER}"))
    assert all(rows[i].decoded_sha256 == hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items())
    assert all((r.n_tokens == 0) == (texts[i] == "") for i, r in rows.items())
