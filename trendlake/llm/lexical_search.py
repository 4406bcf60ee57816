"""Best documents of each item of a list of queries, by shared partial scores.

A term is a run of ASCII letters and digits and of non-ASCII characters, with
A to Z in lower case.  A document scores, for every term of an item, repeats
included, the term's weight times a share that grows with the term's count in
the document and falls with the document's length (:func:`score_batch`).  All
but the weights is computed in whole numbers, so results don't depend on how
the documents lie in partitions.

1. Items are taken in blocks of bounded size.  Within a block, sets of terms
   that several items share are found (:func:`share`): each item's terms are
   put in order of how many items hold them, and neighbours that several items have
   become one shared set, the commonest first, which can be part of larger ones.
   The sets form a graph whose ends are the items.
2. One pass over all documents keeps, per document, its length and the counts
   of the block's terms.  How many documents hold each term comes from that.
3. A second pass over these counts computes the partial scores of a batch of
   documents once for each shared set, adds them up along the graph, and keeps
   each item's best documents.  Their merge ranks them.

Null and empty texts have no terms: such items get no rows and such documents
are never found.  Rows that repeat an item's id and text count once; different
texts of one id are one item with the terms of all.  Each row of the documents
is a document; rows without an id are left out.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.lake import new_run_folder
from trendlake.llm.texts import from_texts

BLOCK_ITEMS = 1_000
BLOCK_BYTES = 8_000_000
BATCH_DOCS = 2_000
CHUNK = 1 << 20
SLICES = 64

_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in a text, counted in chunks that end between terms."""
    data = (text or "").encode().translate(_TERMS)
    counts: Counter = Counter()
    start = 0
    while start < len(data):
        end = data.find(b" ", start + CHUNK)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def share(items: list[Counter]) -> tuple[list[bytes], list[list[tuple[int, int]]], list[list[tuple[int, int]]]]:
    """Shared sets of a block of items: its terms, the parts of each set, and the parts of each item.

    A part is (number, times).  Numbers below ``len(terms)`` are terms, later
    ones are sets, each of which has only parts with smaller numbers.
    """
    spread = Counter(t for item in items for t in item)
    terms = sorted(spread, key=lambda t: (-spread[t], t))
    number = {t: i for i, t in enumerate(terms)}
    parts = [sorted((number[t], n) for t, n in item.items()) for item in items]
    sets: list[list[tuple[int, int]]] = []
    while True:
        held = Counter(pair for item in parts for pair in zip(item, item[1:]))
        merged: dict[tuple, tuple[int, int]] = {}
        joined: set[tuple[int, int]] = set()
        for pair in sorted((p for p, n in held.items() if n > 1), key=lambda p: (-held[p], p)):
            if joined.isdisjoint(pair):  # so no two new sets compete for a part of an item
                joined.update(pair)
                merged[pair] = (len(terms) + len(sets), 1)
                sets.append(list(pair))
        if not merged:
            return terms, sets, parts
        parts = [_replaced(item, merged) for item in parts]


def _replaced(item: list[tuple[int, int]], merged: dict) -> list[tuple[int, int]]:
    out, at = [], 0
    while at < len(item):
        whole = merged.get((item[at], item[at + 1])) if at + 1 < len(item) else None
        out.append(whole or item[at])
        at += 2 if whole else 1
    return out


def score_batch(lengths: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, weights: np.ndarray, sets: list, items: list, n_docs: int, n_terms: int) -> Iterator[np.ndarray]:
    """Scores of a batch of documents for each item in turn.

    ``terms`` and ``counts`` hold, document after document, the terms found and
    how often; ``sizes`` says how many belong to each document.
    """
    row = np.repeat(np.arange(len(sizes)), sizes)
    norm = 75 + 25 * lengths * n_docs // n_terms
    score = weights[terms] * (1_000_000_000 * counts // (1_000 * counts + 12 * norm[row]))
    order = np.argsort(terms, kind="stable")
    row, score = row[order], score[order]
    bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
    partial: list[np.ndarray] = []

    def total(parts: list[tuple[int, int]]) -> np.ndarray:
        out = np.zeros(len(sizes), np.int64)
        for part, times in parts:
            if part < len(weights):
                at = slice(bounds[part], bounds[part + 1])
                out[row[at]] += score[at] * times
            else:
                out += partial[part - len(weights)]
        return out

    for parts in sets:
        partial.append(total(parts))
    for parts in items:
        yield total(parts)


def _matches(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document: number of terms, and numbers and counts of those in ``terms``."""
    number = {t: i for i, t in enumerate(terms)}

    def count(texts: list[str | None]) -> list[list]:
        lengths, found, counts = [], [], []
        for text in texts:
            held = term_counts(text)
            known = [t for t in held if t in number]
            lengths.append(held.total())
            found.append([number[t] for t in known])
            counts.append([held[t] for t in known])
        return [lengths, found, counts]

    return from_texts(docs, count, "n_terms bigint, terms array<int>, counts array<bigint>")


def _search_block(docs: DataFrame, items: list[tuple[int, Counter]], best: int) -> DataFrame:
    """Candidates (item_id, doc_id, score) for the best documents of a block of items."""
    spark = docs.sparkSession
    ids = np.array([i for i, _ in items], np.int64)
    terms, sets, parts = share([counts for _, counts in items])
    path = f"{new_run_folder(spark, 'search')}/matches"
    _matches(docs, terms).write.parquet(path)
    matches = spark.read.parquet(path)
    n_docs, n_terms = matches.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    held = np.zeros(len(terms), np.int64)  # one number for each term of the block
    for term, n in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        for batch in (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, b.num_rows, BATCH_DOCS)):
            doc, length, found, counts = (batch.column(c) for c in ("doc_id", "n_terms", "terms", "counts"))
            flat = [a.flatten().to_numpy(zero_copy_only=False) for a in (found, counts)]
            doc, sizes = doc.to_numpy(zero_copy_only=False), found.value_lengths().to_numpy(zero_copy_only=False)
            scores = score_batch(length.to_numpy(zero_copy_only=False), *flat, sizes, weights, sets, parts, n_docs, n_terms)
            for i, score in enumerate(scores):
                old, old_doc = top[i]
                hits = np.flatnonzero(score >= (old[-1] if len(old) == best else 1))
                if len(hits):
                    new, new_doc = np.append(old, score[hits]), np.append(old_doc, doc[hits])
                    order = np.lexsort((new_doc, -new))[:best]
                    top[i] = new[order], new_doc[order]
        sizes = [len(score) for score, _ in top]
        columns = [np.repeat(ids, sizes), np.concatenate([d for _, d in top]), np.concatenate([s for s, _ in top])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return matches.mapInArrow(keep_best, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``best`` documents for each row of ``items`` (item_id, text)."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    items = items.select("item_id", "text").where(F.col("item_id").isNotNull() & (F.length("text") > 0)).distinct()
    n, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = math.ceil(max(n / BLOCK_ITEMS, size / BLOCK_BYTES))
    found = [docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")]
    for block in range(blocks):
        held: dict[int, Counter] = defaultdict(Counter)  # one block of items, about BLOCK_BYTES of text
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            held[item].update(term_counts(text))
        if any(held.values()):
            found.append(_search_block(docs, sorted(held.items()), best))
    candidates = reduce(DataFrame.unionByName, found)
    # An item has candidates from every task, so they are ranked in slices first.
    order = [F.desc("score"), "doc_id"]
    part = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).orderBy(*order)
    few = candidates.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
