"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

A document is the set of its distinct runs of five words, A to Z in lower
case.  Two documents are linked if their sets' Jaccard similarity is at least
0.75; a component is what links connect, and its smallest id is kept.

1. A task hashes its documents' shingles and keeps, for each of 150
   permutations, the smallest and the largest value: 300 signature values for
   150 evaluations.  Bands of six values give 50 keys per document.  Of pairs
   at the threshold, all but one in 18,000 share a key.
2. Documents with equal sets become one class, represented by its smallest id.
3. Classes that share a key, directly or through others, form a candidate
   group.  Only classes in such groups go on.
4. Within a candidate group, shared shingles are counted on the whole sets.  A
   large group is dealt into blocks, and each pair of blocks is a task of its
   own, so no task holds more than two blocks.  A task returns one row per
   linked document, not its pairs.
5. The links' components are the result.

Null and empty texts have no shingles and are linked with nothing.  Texts of
fewer than five words have one shingle, the whole text.  Rows that repeat an id
count as one document; each gets a row of the result.  Rows with a null id are
left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.components import components
from trendlake.llm.texts import from_texts, saved

WORDS = 5
BANDS = 50
BAND_VALUES = 6
SIMILAR = 75  # in hundredths
BLOCK_DOCS = 1_000
BLOCK_SHINGLES = 2_000_000
CHUNK = 1 << 20

_LOWER = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = _random.integers(1, 2**63, 2 * WORDS, dtype=np.uint64) * 2 + 1
_FACTORS = _random.integers(1, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64) * 2 + 1
_TERMS = _random.integers(1, 2**63, BANDS * BAND_VALUES // 2, dtype=np.uint64)
_MIX = _random.integers(1, 2**63, (BANDS, BAND_VALUES, 1), dtype=np.uint64) * 2 + 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, computed in chunks that end at a space."""
    data = (text or "").encode().translate(_LOWER)
    out = [np.empty(0, np.uint64)]
    start = 0
    while start < len(data):
        end = len(data) if len(data) - start <= CHUNK else (data.rfind(b" ", start, start + CHUNK) + 1 or data.find(b" ", start + CHUNK) + 1 or len(data))
        codes = np.frombuffer(data, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff((codes != 32).view(np.int8), prepend=0, append=0))
        powers = np.full(len(codes) + 1, _BASE)
        powers[0] = 1
        sums = np.append(np.uint64(0), np.cumsum(_BYTE[codes] * np.cumprod(powers)[:-1]))
        powers[1:] = _BACK
        first, last = edges[::2], edges[1::2]
        out.append(mix((sums[last] - sums[first]) * np.cumprod(powers)[first]))
        start = end
    return np.concatenate(out)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(WORDS, len(words))
    place = _PLACE[:WORDS] if size == WORDS else _PLACE[size : size + size]
    runs = sum(words[k : len(words) - size + 1 + k] * place[k] for k in range(size))
    return np.unique(mix(runs + np.uint64(size)))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Keys (one row per set, one column per band) from the least and greatest value under each permutation."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    ends = np.empty((2 * len(_FACTORS), len(sets)), np.uint64)
    for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS, strict=True)):
        permuted = values * factor + term
        ends[2 * k] = np.minimum.reduceat(permuted, starts)
        ends[2 * k + 1] = np.maximum.reduceat(permuted, starts)
    keys = (ends.reshape(BANDS, BAND_VALUES, -1) * _MIX).sum(axis=1, dtype=np.uint64)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None]).T.view(np.int64)


def sketch(texts: list[str | None]) -> list[list]:
    """Per text: number of shingles, two fingerprints of the set, and band keys."""
    out: list[tuple] = [(0, None, None, None)] * len(texts)
    sets: dict[int, np.ndarray] = {}

    def flush() -> None:
        for (i, s), keys in zip(sets.items(), band_keys(list(sets.values())) if sets else (), strict=True):
            prints = (int(mix(s + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2))
            out[i] = (len(s), *prints, keys.tolist())
        sets.clear()

    held = 0
    for i, text in enumerate(texts):
        if len(s := shingles(text)):
            sets[i] = s
            held += len(s)
        if held > 30_000:  # what stays in a processor's cache
            flush()
            held = 0
    flush()
    return list(zip(*out, strict=True))


def linked(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Each linked document with the smallest id it is connected to among these."""
    sizes = np.array([len(s) for s in sets])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(at, kind="stable")]
    bounds = np.append(0, np.cumsum(np.bincount(at, minlength=len(values))))
    ranks = np.split(at, np.cumsum(sizes)[:-1])
    order = np.argsort(ids, kind="stable")
    left = np.ones(len(sets), bool)
    out = []
    for root in order:
        if not left[root]:
            continue
        left[root] = False
        queue = [root]
        while queue:
            i = queue.pop()
            shared = np.bincount(np.concatenate([owner[bounds[r] : bounds[r + 1]] for r in ranks[i]]), minlength=len(sets))
            near = np.flatnonzero(left & (100 * shared >= SIMILAR * (sizes[i] + sizes - shared)))
            left[near] = False
            queue += near.tolist()
            out += [(int(ids[j]), int(ids[root])) for j in near]
    return out


def candidate_blocks(classes: DataFrame) -> DataFrame:
    """Classes (id, n_shingles, keys) that may have links: id, group, and the numbers of the two blocks of each task."""
    keys = classes.select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least <> most")
    groups = components(keys.join(shared, "key").select(F.col("id").alias("a"), F.col("least").alias("b")))
    members = groups.join(classes.select("id", "n_shingles"), "id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    tasks = members.join(sizes, "component").withColumn("own", own).select("id", "component", "own", F.explode(others).alias("other"))
    return tasks.select("id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text)."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    fields = "n_shingles bigint, print_a bigint, print_b bigint, keys array<bigint>"
    sketches = saved(from_texts(docs, sketch, fields))
    same = ["n_shingles", "print_a", "print_b"]
    classes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    classes = saved(classes)

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        found = linked(group["doc_id"].to_numpy(), [shingles(t) for t in group["text"]])
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    tasks = docs.where(F.length("text") > 0).join(candidate_blocks(classes), F.col("doc_id") == F.col("id"))
    links = tasks.select("component", "low", "high", "doc_id", "text").groupBy("component", "low", "high").applyInPandas(confirm, "a bigint, b bigint")
    # An id in two classes stands for one document, so its classes are linked by the id itself.
    found = components(links)
    named = classes.select(*same, "id").join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    rows = sketches.select("doc_id", *same).join(named, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
