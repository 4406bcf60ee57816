"""Dropping lines that earlier documents hold, with an index that can take documents back.

A line counts by its key: white space at both ends is left out and A to Z are
in lower case.  Of lines whose key has ten or more characters and is held by
several documents, only those in the document with the smallest id stay.

The index is a folder with the steps taken so far; each step, adding or
removing documents, writes new tables beside the earlier ones:

* references: one row for each key of a document added (change 1) or removed
  (change -1)
* counts: for each key that the step changed, how many documents hold it now
  and the smallest id among them; the latest row of a key counts
* filters: cuckoo filters of all keys held, dealt into shards by the key

When documents are added, the filters tell which of their keys may be stored;
only these are looked up in the counts, the others are new.  The exact counts
then say which keys enter the filters or leave them, so a filter holds each key
once and removals are safe.  A key that many documents hold is one row in every
step but the references, which are never gathered by key.

A step is read once its last table is complete, so a stopped one can be taken
again in a new folder.  Keys are compared by 128-bit digests.  Null and empty
texts are one empty line.  Rows without an id keep all lines and don't count;
rows that repeat an id are one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.cuckoo import PLACES, CuckooFilter
from trendlake.llm.texts import from_texts, lower_bytes, parts

FILTER = "shard bigint, held bigint, marks binary, rest binary"
SHORTEST = 10
SHARD_BUCKETS = 1 << 15
SHARD_KEYS = SHARD_BUCKETS * PLACES * 3 // 4
HOT_SHARE = 1_000

_SPACE = b" \t\n\v\f\r"


def line_keys(text: str | None) -> list[bytes | None]:
    """Digest of the key of each line; none for shorter keys, which never count."""
    keys = [line.strip(_SPACE) for line in lower_bytes(text).split(b"\n")]
    return [xxhash.xxh3_128_digest(k) if len(k) >= SHORTEST and (len(k) >= 4 * SHORTEST or len(k.decode()) >= SHORTEST) else None for k in keys]


def references(docs: DataFrame) -> DataFrame:
    """key and doc_id: the keys of each document in ``docs`` (doc_id, text)."""

    def keys(texts: list[str | None]) -> list[list]:
        return [[list(set(line_keys(text)) - {None}) for text in texts]]

    found = from_texts(docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()), keys, "keys array<binary>")
    return found.select(F.explode("keys").alias("key"), "doc_id")


@dataclass(frozen=True)
class LineIndex:
    """The folders of the steps taken, the last one first, and the number of shards of the filters."""

    steps: tuple[str, ...] = ()
    shards: int = 0

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Rows of one table in all steps; later steps have a greater ``step``."""
        found = [spark.read.parquet(f"{folder}/{table}").withColumn("step", F.lit(-at)) for at, folder in enumerate(self.steps)]
        return reduce(DataFrame.unionByName, found)

    def counts(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """key, n_docs and first_id of all keys that documents hold, or of those in ``keys``."""
        stored = self.read(spark, "counts")
        stored = stored if keys is None else stored.join(keys.select("key"), "key", "left_semi")
        latest = stored.groupBy("key").agg(F.max_by(F.struct("n_docs", "first_id"), "step").alias("now"))
        return latest.select("key", "now.*").where("n_docs > 0")

    def filters(self, spark: SparkSession) -> DataFrame:
        """The filter of each shard, with the number of keys in it."""
        return spark.read.parquet(f"{self.steps[0]}/filters") if self.steps else spark.createDataFrame([], FILTER)


def _hashes(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(k[:8] for k in keys), np.uint64)


def _opened(shard: pd.DataFrame) -> CuckooFilter:
    return CuckooFilter(SHARD_BUCKETS, *(shard[c].iloc[0] for c in ("marks", "rest") if len(shard)))


def _probe(keys: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    return keys.loc[_opened(shard).may_hold(_hashes(keys["key"])), ["key"]]


def _update(keys: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter without the keys that no document holds any more (n_docs 0) and with the others."""
    changed, leaving = _opened(shard), keys["n_docs"] == 0
    changed.remove(_hashes(keys.loc[leaving, "key"]))
    changed.add(_hashes(keys.loc[~leaving, "key"]))
    held = shard["held"].sum() + len(keys) - 2 * leaving.sum()
    number = (keys if len(keys) else shard)["shard"].iloc[0]
    return pd.DataFrame([(number, held, *changed.state())], columns=["shard", "held", "marks", "rest"])


def _with_filters(spark: SparkSession, index: LineIndex, folder: str) -> LineIndex:
    """``index`` after the step whose counts lie in ``folder``: writes the step's filters."""
    after = LineIndex((folder, *index.steps), index.shards)
    changed = spark.read.parquet(f"{folder}/counts").where("moves")
    filters = index.filters(spark)
    held = filters.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    needed = math.ceil((held + changed.where("n_docs > 0").count()) / SHARD_KEYS)
    if needed > index.shards:  # start anew, with room to grow
        after = LineIndex(after.steps, 2 * needed)
        changed, filters = after.counts(spark), LineIndex().filters(spark)
    keys = changed.select("key", "n_docs", _shard(after)).groupBy("shard")
    keys.cogroup(filters.groupBy("shard")).applyInPandas(_update, FILTER).write.parquet(f"{folder}/filters")
    return after


def _shard(index: LineIndex) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(max(index.shards, 1))).alias("shard")


def add_documents(spark: SparkSession, index: LineIndex, added: DataFrame, folder: str) -> LineIndex:
    """``index`` with the documents whose :func:`references` are ``added``; none of them may be in it.

    The step's tables are written to ``folder``, which must be new.
    """
    added.distinct().withColumn("change", F.lit(1)).write.parquet(f"{folder}/references")
    keys = spark.read.parquet(f"{folder}/references").groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
    if index.steps:
        probed = keys.select("key", _shard(index)).groupBy("shard").cogroup(index.filters(spark).groupBy("shard"))
        keys = keys.join(index.counts(spark, probed.applyInPandas(_probe, "key binary")), "key", "left")
    else:
        keys = keys.withColumns({c: F.lit(None).cast("bigint") for c in ("n_docs", "first_id")})
    n_docs, first_id = F.col("n") + F.coalesce("n_docs", F.lit(0)), F.least("first", "first_id")
    counts = keys.select("key", n_docs.alias("n_docs"), first_id.alias("first_id"), F.col("n_docs").isNull().alias("moves"))
    counts.write.parquet(f"{folder}/counts")
    return _with_filters(spark, index, folder)


def remove_documents(spark: SparkSession, index: LineIndex, ids: DataFrame, folder: str) -> LineIndex:
    """``index`` without the documents in ``ids`` (doc_id), as if they had never been added.

    The step's tables are written to ``folder``, which must be new.
    """

    def held(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "doc_id").agg(F.sum("change").alias("held")).where("held > 0").select("key", "doc_id")

    stored = index.read(spark, "references")
    gone = held(stored.join(ids.select("doc_id").distinct(), "doc_id", "left_semi"))
    gone.withColumn("change", F.lit(-1)).write.parquet(f"{folder}/references")
    gone = spark.read.parquet(f"{folder}/references")
    changed = gone.select("key").distinct()
    left = held(stored.drop("step").unionByName(gone).join(changed, "key", "left_semi"))
    left = left.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_id"))
    counts = changed.join(left, "key", "left").select("key", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "first_id", F.col("n_docs").isNull().alias("moves"))
    counts.write.parquet(f"{folder}/counts")
    return _with_filters(spark, index, folder)


def _repeats(spark: SparkSession, index: LineIndex) -> DataFrame:
    """doc_id and keys: the keys of each document that one with a smaller id holds too."""
    stored = index.read(spark, "references").select("key", "doc_id")
    repeated = index.counts(spark).where("n_docs > 1")
    # Fewer than HOT_SHARE keys can each have more than their share of all references.
    hot = F.broadcast(repeated.where(F.col("n_docs") * HOT_SHARE > stored.count()))
    rest = stored.join(hot, "key", "left_anti").join(repeated, "key")
    found = stored.join(hot, "key").unionByName(rest).where("doc_id > first_id")
    return found.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """doc_id, n_lines, n_dropped and the text left of ``docs`` (doc_id, text), which are in the index."""

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            rows = []
            for text, keys in zip(part.column("text").to_pylist(), part.column("keys").to_pylist(), strict=True):
                lines, gone = (text or "").split("\n"), set(keys or ())
                left = [line for line, key in zip(lines, line_keys(text), strict=True) if key not in gone] if gone else lines
                rows.append((len(lines), len(lines) - len(left), "\n".join(left)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "n_lines", "n_dropped", "text"])

    known = docs.select("doc_id", "text").join(_repeats(docs.sparkSession, index), "doc_id", "left")
    return known.mapInArrow(drop, "doc_id bigint, n_lines bigint, n_dropped bigint, text string")
