"""Grouping of spelling variants through pairs of trie nodes.

Two words are near if one character is inserted, deleted or replaced.  A
rarer word's form is its commonest near word, if that one is ten times as
frequent; following forms leads to the root of a group of variants.

1. Words are counted, and put in order.  All beginnings of words are nodes of
   one trie, all ends of words nodes of a second one over the reversed words.
   Each node gets a number (:func:`number_nodes`): a task numbers those of its
   range of words by itself, and the few beginnings that words of two ranges
   share are numbered beforehand.
2. A word gives a pair of numbers (node before, node after) for each of its
   characters skipped, and one for each place where a character could be
   inserted.  Words with equal pairs are near, and no others are.
3. A pair names the text before and after, so it can be shared by one word
   without the character and by one word for each letter in its place.  Each
   member of such a small group takes its count of near words and the
   commonest of them from it, so near words are never written out as pairs.

Null and empty texts have no words.  Repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count as numbers

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.texts import lower_bytes, parts, saved

SHORTEST = 7
RATIO = 10

_RUN = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")


def words_of(text: str | None) -> Counter:
    """Words of a text, A to Z in lower case, and how often they occur."""
    return Counter(_RUN.findall(lower_bytes(text).decode()))


def count_words(docs: DataFrame, least: int = 2) -> DataFrame:
    """word and n for words of ``SHORTEST`` or more letters found at least ``least`` times in all texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found: Counter = Counter()
            for text in part.column("text").to_pylist():
                found.update(words_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def shared_length(a: str, b: str) -> int:
    """Number of characters that two texts have in common at their beginnings."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def path(text: str, before: str, nodes: list[int], new: Callable[[int], int]) -> list[int]:
    """Nodes of all beginnings of ``text``, from those of the word before it in order; ``new`` numbers the others by length."""
    known = shared_length(text, before) + 1
    return nodes[:known] + [new(length) for length in range(known, len(text) + 1)]


def number_nodes(words: DataFrame) -> DataFrame:
    """``id``, ``nodes`` and ``turns`` of each row of ``words`` (id, word).

    ``nodes`` are the trie nodes of the word's beginnings, shortest first;
    ``turns`` says for each letter whether it differs from the one before.

    ``words`` must be saved, in order of ``word`` within and across partitions,
    with the partition's number as ``part``.
    """
    # Beginnings that lie in two ranges are shared by the words on both sides
    # of a border: one text for each partition, numbered here.
    ends = words.groupBy("part").agg(F.min("word").alias("first"), F.max("word").alias("last")).orderBy("part").collect()
    counter = numbers(-2, -1)
    borders: dict[int, list[tuple[str, list[int]]]] = {e.part: [] for e in ends}
    before, nodes = "", [-1]
    for left, right in zip(ends, ends[1:]):
        text = right.first[: shared_length(left.last, right.first)]
        before, nodes = text, path(text, before, nodes, lambda length: next(counter))
        borders[left.part].append((text, nodes))
        borders[right.part].append((text, nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, nodes, own = "", [-1], None
        for batch in batches:
            out, turns = [], []
            for part, word in zip(batch.column("part").to_pylist(), batch.column("word").to_pylist(), strict=True):
                own = own or numbers(part << 40)
                known = max(((shared_length(word, text), text, at) for text, at in borders[part]), default=(0, "", [-1]))
                nodes = path(word, before, nodes, lambda length: known[2][length] if length <= known[0] else next(own))
                before = word
                out.append(nodes)
                turns.append([a != b for a, b in zip(word, "\0" + word)])
            columns = [batch.column("id"), pa.array(out, pa.list_(pa.int64())), pa.array(turns, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "nodes", "turns"])

    return words.mapInArrow(run, "id bigint, nodes array<bigint>, turns array<boolean>")


def _in_order(words: DataFrame) -> DataFrame:
    """``words`` saved in order of ``word``, with the number of each partition."""
    return saved(words.repartitionByRange("word").sortWithinPartitions("word").withColumn("part", F.spark_partition_id()))


def node_pairs(words: DataFrame) -> DataFrame:
    """Pairs (before, after) of each word: one per letter skipped and one per place to insert.

    ``words`` has id, n, both lists of nodes and turns.  ``first`` marks a
    skipped letter that doesn't repeat the one before it: skipping either of two
    equal neighbours gives the same text, and only one of them may count.
    """
    size = F.size("turns")

    def pair(at: Column, skipped: int) -> Column:
        first = F.get("turns", at) if skipped else F.lit(False)
        ends = F.get("before", at).alias("before"), F.get("after", size - at - skipped).alias("after")
        return F.struct(*ends, F.lit(bool(skipped)).alias("skipped"), first.alias("first"))

    skips = F.transform(F.sequence(F.lit(0), size - 1), lambda at: pair(at, 1))
    whole = F.transform(F.sequence(F.lit(0), size), lambda at: pair(at, 0))
    return words.select("id", "n", F.explode(F.concat(skips, whole)).alias("pair")).select("id", "n", "pair.*")


def near_words(pairs: DataFrame) -> DataFrame:
    """id, n_near, form_n and form_id (the commonest near word, the first if several are) of words that have near ones."""
    rank = F.struct((-F.col("n")).alias("rank"), "id", "skipped", "first")
    groups = pairs.groupBy("before", "after").agg(F.collect_list(rank).alias("members")).where(F.size("members") > 1)

    def near(one: Column) -> Column:
        replaced = lambda other: one["skipped"] & other["skipped"]
        inserted = lambda other: (one["first"] & ~other["skipped"]) | (other["first"] & ~one["skipped"])
        return F.filter("members", lambda other: (one["id"] != other["id"]) & (replaced(other) | inserted(other)))

    found = groups.select(F.explode(F.transform("members", lambda one: F.struct(one["id"].alias("id"), near(one).alias("near")))).alias("m"))
    found = found.where(F.size("m.near") > 0).select("m.id", F.size("m.near").cast("bigint").alias("n_near"), F.array_min("m.near").alias("best"))
    best = found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return best.select("id", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.id").alias("form_id"))


def roots(forms: DataFrame) -> DataFrame:
    """id and root_id: the end of the chain of ``forms`` (id, form_id) that starts at each id.

    A form is ten times as common as its word, so chains are no longer than
    the largest count has digits.
    """
    following = forms.select(F.col("id").alias("root_id"), F.col("form_id").alias("next"))
    ended, going = [], forms.select("id", F.col("form_id").alias("root_id"))
    while not going.isEmpty():
        step = saved(going.join(following, "root_id", "left"))
        ended.append(step.where("next is null").select("id", "root_id"))
        going = step.where("next is not null").select("id", F.col("next").alias("root_id"))
    return reduce(DataFrame.unionByName, ended, going)


def group_spellings(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n for each row of ``words`` (word, n), which are distinct."""
    # Ids follow the order of the words.
    numbered = _in_order(words.select("word", "n")).withColumn("id", F.monotonically_increasing_id())
    reverse = _in_order(numbered.select("id", F.reverse("word").alias("word")))
    before = number_nodes(numbered).withColumnRenamed("nodes", "before")
    after = number_nodes(reverse).select("id", F.col("nodes").alias("after"))
    near = near_words(node_pairs(numbered.join(before, "id").join(after, "id")))
    formed = F.coalesce(F.col("form_n") >= RATIO * F.col("n"), F.lit(False))
    form = [F.when(formed, F.col(c)).alias(c) for c in ("form_n", "form_id")]
    rows = saved(numbered.join(near, "id", "left").select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *form))
    names = rows.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = roots(rows.where("form_id is not null")).join(rows.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id")
    found = rows.join(names, "form_id", "left").join(ends.select("id", "root"), "id", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
