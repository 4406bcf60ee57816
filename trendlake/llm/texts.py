"""Helpers shared by the operators on texts."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trendlake.lake import work_root
from trendlake.sources.tables import read_table

PART_BYTES = 4_000_000


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one table of ``folder``."""
    return read_table(spark, folder, table, list(columns))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def parts(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts take about ``limit`` bytes, so memory follows that and not the row count."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def from_texts(df: DataFrame, compute: Callable[[list[str | None]], list], fields: str, text: str = "text", limit: int = PART_BYTES) -> DataFrame:
    """Replace the column ``text`` by ``fields``, whose values ``compute`` gives for a list of texts, one list per field.

    A list holds texts of about ``limit`` bytes, or a single longer one.

    Columns of ``df`` with the name of a new field are replaced too.
    """
    new = T.StructType.fromDDL(fields)
    kept = [c for c in df.columns if c != text and c not in new.names]
    kinds = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, text, limit):
            values = compute(part.column(text).to_pylist())
            columns = [part.column(c) for c in kept] + [pa.array(v, kind) for v, kind in zip(values, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=kept + new.names)

    return df.mapInArrow(run, T.StructType(df.select(kept).schema.fields + new.fields))


def keep_texts(df: DataFrame, keep: Callable[[list[str | None]], list[bool]], text: str = "text") -> DataFrame:
    """Rows of ``df``, with all columns, for whose texts ``keep`` says true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, text):
            yield part.filter(pa.array(keep(part.column(text).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, sample: int, longest: int | None = None) -> DataFrame:
    """Rows of ``docs`` with their ``label``, for at most ``sample`` ids chosen by hash.

    Ids without a label, and texts of over ``longest`` characters, are left
    out.  An id with several labels gets the smallest.  Only ids and labels
    are sorted, so the choice costs the same however long the texts are.
    """
    chosen = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    found = docs.join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows of an id and a label
    return found.where(F.coalesce(F.length("text"), F.lit(0)) <= longest) if longest else found


def id_remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text; splits labelled rows into learning and held-out ones."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def lower_bytes(text: str | None) -> bytes:
    """A text in UTF-8, with A to Z in lower case."""
    return (text or "").encode().translate(_LOWER)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Token ids of texts, put together from those of their space-separated pieces.

    Byte-level tokenizers never join characters across a space that a
    non-space character follows, so each distinct piece is encoded once and
    looked up afterwards.  ``encode`` gives the ids (little-endian unsigned
    32-bit integers) of a list of pieces.  At most ``limit`` pieces are kept,
    and none of over ``LONGEST`` characters, which hardly come again; so what is
    held is bounded also for scripts without spaces.
    """

    BREAK = re.compile(r" (?=\S)")
    LONGEST = 100

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode = encode
        self.limit = limit
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}  # pieces that follow a space, which is part of them

    def ids(self, texts: list[str | None]) -> list[bytes]:
        if len(self.first) + len(self.later) > self.limit:
            self.first, self.later = {}, {}
        split = [self.BREAK.split(t) if t else [""] for t in texts]
        first = sorted({s[0] for s in split} - self.first.keys())
        later = sorted(set().union(*(s[1:] for s in split)) - self.later.keys())
        found = self.encode(first + [" " + p for p in later])
        self.first.update(zip(first, found))
        self.later.update(zip(later, found[len(first) :]))
        look = self.later.__getitem__
        ids = [self.first[s[0]] + b"".join(map(look, s[1:])) for s in split]
        for kept, new in ((self.first, first), (self.later, later)):
            for piece in new:
                if len(piece) > self.LONGEST:
                    del kept[piece]
        return ids
