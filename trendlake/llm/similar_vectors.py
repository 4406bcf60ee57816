"""Near-duplicate vectors: balanced binary codes, Hamming tables, exact cosine.

Iterative quantisation learns rotations after which the signs of a vector's
components make a code whose bits split the data evenly and stay equal for
near vectors.  The code is cut into parts, each the key of one table; vectors
that share a key in any table are compared by their cosine in double
precision.  The parts get longer with the logarithm of the number of vectors,
so tables keep about 32 vectors a key.  Tables are added until the share
``RECALL`` of sample vectors meets a partner made at the threshold.  The more
of their direction vectors have in common, the more tables that takes; where
``MOST_TABLES`` are not enough, the parts get shorter, down to a single key for
all vectors.

Rotations are learned from at most ``SAMPLE`` vectors, and tables measured on
``MEASURED`` others if there are so many; all vectors are indexed and compared.  A key that many vectors share is dealt into blocks,
with a task for each pair of blocks.  Tasks return counts and one row per
linked vector, never pairs; a pair that meets in several tables counts in the
first of them.

Equal vectors are compared once.  Vectors that are null, empty, zero, or hold
a null or non-finite component link with nothing.  Vectors of each length have
rotations and tables of their own.  Rows with a null id are left out; rows that
repeat an id each get a row and count as vectors of their own.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.components import components
from trendlake.llm.texts import saved

COSINE = 0.95
RECALL = 0.995
SAMPLE = 5_000
MEASURED = 2_000
KEY_VECTORS = 32
MOST_TABLES = 128
BLOCK = 1_000
GROUP_ROWS = 20_000


def learn_rotation(x: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation of centred vectors that brings them close to the corners of a cube."""
    _, axes = np.linalg.eigh(x.T @ x)
    v = x @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(v.T @ np.sign(v @ rotation))
        rotation = left @ right
    return axes @ rotation


def partners(x: np.ndarray) -> np.ndarray:
    """For each centred unit vector another one, as far from the centre, at the threshold of the uncentred cosine."""
    squares = (x * x).sum(axis=1, keepdims=True)
    cosine = np.clip(1 - (1 - COSINE) / np.maximum(squares, 1e-12), -1, 1)
    aside = np.random.default_rng(0).normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) / np.maximum(squares, 1e-12) * x
    aside *= np.sqrt(squares) / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return cosine * x + np.sqrt(1 - cosine**2) * aside


def learn_tables(x: np.ndarray, count: int) -> np.ndarray:
    """Directions whose signs make the keys of ``count`` vectors: an array (table, component, bit), from centred sample vectors."""
    x, measured = x[:SAMPLE], x[-MEASURED:]
    other = partners(measured)
    turn, equal = np.zeros((x.shape[1], 0)), np.zeros((len(measured), 0), bool)
    for width in range(min(24, max(6, round(math.log2(max(count, 1) / KEY_VECTORS)))), 0, -1):
        met = np.zeros(len(measured), bool)
        for table in range(MOST_TABLES):
            end = (table + 1) * width
            while turn.shape[1] < end:
                more = learn_rotation(x, turn.shape[1] // x.shape[1])
                turn, equal = np.hstack([turn, more]), np.hstack([equal, (measured @ more > 0) == (other @ more > 0)])
            met |= equal[:, end - width : end].all(axis=1)
            if met.mean() >= RECALL:
                return turn[:, :end].reshape(-1, table + 1, width).transpose(1, 0, 2)
    return np.zeros((1, x.shape[1], 0))


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def compare(x: np.ndarray, ids: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, block: np.ndarray, within: bool) -> list[tuple]:
    """Links among vectors that share a key of ``table``: id, new links, and the smallest id connected to it here.

    Of two blocks only pairs across them count, of one block (``within``) all.
    """
    near = x @ x.T >= COSINE
    np.fill_diagonal(near, False)
    some = np.flatnonzero(near.any(axis=1))
    near, ids, keys, block = near[np.ix_(some, some)], ids[some], keys[some], block[some]
    new = near if within else near & (block[:, None] != block)
    for k in range(table):
        new = new & (keys[:, k, None] != keys[:, k])
    counts = new @ copies[some]
    label, left = ids.copy(), np.ones(len(ids), bool)
    for root in np.argsort(ids, kind="stable"):
        queue = [root] if left[root] else []
        left[root] = False
        while queue:
            found = np.flatnonzero(near[queue.pop()] & left)
            left[found] = False
            label[found] = ids[root]
            queue += found.tolist()
    return list(zip(ids.tolist(), counts.tolist(), label.tolist(), strict=True))


def linked_classes(classes: DataFrame) -> DataFrame:
    """embedding, n_links and component_id of distinct vectors of one length (embedding, id, copies)."""
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(SAMPLE + MEASURED).select("embedding").collect()
    x = unit(pd.Series([r[0] for r in sample]))
    middle = x.mean(axis=0)
    turns = learn_tables(x - middle, classes.count())
    tables, _, width = turns.shape
    weights = 1 << np.arange(width)

    @F.pandas_udf("array<int>")
    def codes(embedding: pd.Series) -> pd.Series:
        centred = unit(embedding) - middle
        return pd.Series(list(np.stack([(centred @ turn > 0) @ weights for turn in turns], axis=1).astype(np.int32)))

    coded = saved(classes.withColumn("keys", codes("embedding")))
    keyed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    sizes = keyed.groupBy("table", "key").count().where("count > 1")
    sizes = sizes.select("table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = keyed.join(sizes, ["table", "key"]).withColumn("block", block)
    tasks = tasks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = tasks.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    groups = 1 + coded.count() * tables // GROUP_ROWS
    tasks = tasks.withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("table", "key"), F.lit(groups))).otherwise(F.xxhash64("table", "key", "low", "high")))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        x, keys = unit(group["embedding"]), np.array(group["keys"].tolist())
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        found = []
        for (table, _, low, high), at in group.groupby(["table", "key", "low", "high"]).indices.items():
            found += compare(x[at], ids[at], copies[at], keys[at], table, block[at], low == high)
        return pd.DataFrame(found, columns=["id", "links", "label"]).astype("int64")

    columns = ["task", "table", "key", "low", "high", "block", "id", "copies", "embedding", "keys"]
    found = saved(tasks.select(columns).groupBy("task").applyInPandas(run, "id bigint, links bigint, label bigint"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = classes.join(links, "id", "left").join(components(found.select(F.col("id").alias("a"), F.col("label").alias("b"))), "id", "left")
    return named.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding)."""
    vectors = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull())
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0)
    classes = saved(vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))
    size = F.size("embedding")
    lengths = [r[0] for r in classes.select(size).distinct().collect()]  # as many as models that made vectors
    none = classes.select("embedding", F.col("id").alias("n_links"), F.col("id").alias("component_id")).limit(0)
    named = reduce(DataFrame.unionByName, [linked_classes(classes.where(size == n)) for n in sorted(lengths)], none)
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
