"""Chat formatting of maximal conversations.

Chat services often log a conversation again after each turn, so most logged
conversations are the beginning of a longer one.  A running hash over the
turns identifies each beginning: a conversation goes if its hash over all its
turns is that of a beginning of another, longer conversation.  Of equal
conversations the one with the smallest id stays.  The rest are rendered as
chat text.

The running hash combines, for each position, a hash of the position, role and
text, in 128 bits.  Only hashes and positions are sorted and compared; texts of
dropped conversations are never shuffled into the rendering.

Rows without a conversation id are left out, and exact repeats of a row count
once.  Turns of one number are ordered by role and text.  A null number comes
first, a null role is ``unknown``, a null text is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.texts import saved

START, END = "<|im_start|>", "<|im_end|>"
PART_CHARS = 10_000_000


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of conversations that are no beginning of another one."""
    hashes = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", _role().alias("role"), F.xxhash64(_role(), _text()).alias("a"), F.xxhash64(_text(), _role(), F.lit(1)).alias("b")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = hashes.distinct().withColumn("n_turns", F.row_number().over(order))
    beginnings = numbered.select(
        "conv_id",
        "n_turns",
        F.bit_xor(F.xxhash64("n_turns", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("n_turns", "b")).over(so_far).alias("b"),
        F.lead("n_turns").over(order).isNull().alias("whole"),
    )
    beginnings = saved(beginnings)
    same = ["n_turns", "a", "b"]
    whole = beginnings.where("whole").groupBy(*same).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(beginnings.where("not whole").select(same).distinct(), same, "left_anti").select("conv_id", "n_turns")


def render(turns: DataFrame, chosen: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Chat text of the ``chosen`` conversations: conv_id, part, n_turns, text.

    A conversation is one row (part 0) unless it is longer than ``part_chars``;
    then its turns are dealt in order to several rows.  Marks inside a turn's
    text are broken up, so they cannot end the turn.
    """
    texts = turns.select("conv_id", "turn", _role().alias("role"), _text().alias("text")).distinct().join(chosen, "conv_id")
    marked = F.concat(F.lit(START), "role", F.lit("\n"), F.replace("text", F.lit("<|"), F.lit("< |")), F.lit(f"{END}\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", F.xxhash64("role", "text"), F.xxhash64("text", "role", F.lit(1)))
    placed = texts.select(
        "conv_id",
        "n_turns",
        F.row_number().over(order).alias("position"),
        F.floor(F.sum(F.length("text") + 1).over(order.rowsBetween(Window.unboundedPreceding, 0)) / part_chars).alias("part"),
        marked.alias("text"),
    )
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "text"))), lambda t: t["text"]), "")
    return placed.groupBy("conv_id", "part", "n_turns").agg(joined.alias("text"))


def _role() -> Column:
    return F.coalesce("role", F.lit("unknown"))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))
