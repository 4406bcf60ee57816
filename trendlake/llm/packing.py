"""Packing of tokenized texts into sequences of fixed length by minimum bin slack.

Each sequence takes the longest piece left and, of the lengths still
available, the combination that fills it best; a subset-sum over bit sets
finds that combination.  Pieces of one length are interchangeable, so the
search needs only the number of pieces per length.  A combination is used as
often as the counts allow before the next search, which keeps the number of
searches near the number of lengths, however many pieces there are.  That
small plan is made on the Spark driver; the pieces themselves stay in Spark
and find their place by their rank among pieces of their length.

Only texts longer than a sequence are cut: into full sequences, after a first
piece that takes what is left over.

Null and empty texts hold the end token alone.  Repeated rows are packed like
other rows, each with a place of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.bpe import rank_encoding, read_ranks
from trendlake.llm.texts import PieceCache, from_texts, saved

CAPACITY = 1024
PIECE = "struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>"


@lru_cache(maxsize=1)
def pieces_of(vocabulary: str) -> PieceCache:
    """Ids by a rank file of a byte-level vocabulary; the names of special tokens in a text are ordinary text."""
    encode = rank_encoding(read_ranks(vocabulary)).encode_ordinary
    return PieceCache(lambda texts: [np.array(encode(t), "<u4").tobytes() for t in texts])


def cut(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """Number, start, length and CRC-32 of each piece of a text's ids."""
    n = len(ids) // 4
    ends = range((n - 1) % capacity + 1, n + 1, capacity)
    return [(k, start := max(0, end - capacity), end - start, zlib.crc32(ids[4 * start : 4 * end])) for k, end in enumerate(ends)]


def cut_texts(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``docs`` without ``text``, and piece, start, length and ids_crc32."""
    end = np.array([end_id], "<u4").tobytes()
    docs = docs.drop("piece", "start", "length", "ids_crc32")
    compute = lambda texts: [[cut(ids + end, capacity) for ids in pieces_of(vocabulary).ids(texts)]]
    return from_texts(docs, compute, f"pieces array<{PIECE}>").select(*docs.drop("text").columns, F.inline("pieces"))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum of at most ``room``."""
    reach, before, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... copies together make every number of copies
            take = min(copies, left)
            before.append((reach, length, take))
            reach |= reach << length * take & mask
            left, copies = left - take, copies * 2
        if reach >> room:
            break
    target, chosen = reach.bit_length() - 1, {}
    for earlier, length, take in reversed(before):
        if not earlier >> target & 1:
            chosen[length] = chosen.get(length, 0) + take
            target -= length * take
    return chosen


def minimum_slack_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths and how many sequences use each."""
    counts = {n: c for n, c in counts.items() if c}
    plan = []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // m for n, m in chosen.items())
        plan.append((times, chosen))
        for n, m in chosen.items():
            counts[n] -= times * m
            if not counts[n]:
                del counts[n]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Ranks are taken within a length and one of several salts, so that a
    length which many pieces share is spread over tasks.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"))
    names = pieces.columns
    salts = 64 + pieces.count() // 10_000_000
    salted = pieces.withColumn("_salt", (F.monotonically_increasing_id() % salts).cast("int"))
    groups = salted.groupBy("length", "_salt").count().orderBy("length", "_salt").collect()  # capacity x salts rows at most
    counts: dict[int, int] = {}
    before = {}
    for length, salt, n in groups:
        before[length, salt] = counts.get(length, 0)
        counts[length] = counts.get(length, 0) + n
    segments: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in counts}
    used, sequences = dict.fromkeys(counts, 0), 0
    for times, chosen in minimum_slack_plan(counts, capacity):
        offset = 0
        for length, m in chosen.items():
            segments[length].append((used[length], m, sequences, offset))
            used[length] += times * m
            offset += m * length
        sequences += times
    tables = {n: np.array(s, dtype=np.int64).T for n, s in segments.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, salt, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_salt", "_rank"))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            for n in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == n)
                number = rank[at] - 1 + np.array([before[n, s] for s in salt[at].tolist()])
                first, m, start, shift = tables[n][:, np.searchsorted(tables[n][0], number, side="right") - 1]
                sequence[at], offset[at] = start + (number - first) // m, shift + (number - first) % m * n
            columns = [*map(batch.column, names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(F.lit(0))))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return ranked.mapInArrow(place, schema)
