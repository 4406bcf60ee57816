"""Secrets in texts: known forms, and strings that pass for random.

Known forms are assignments to names like ``password`` or ``api_key``, access
key ids that begin with AKIA, and long lower-case hexadecimal strings.

Other long strings that hold a letter, and what is left of them beside known
forms, are judged by a battery of randomness tests.  Their characters suggest an
encoding (hexadecimal, letters, base 32, letters and digits, base 64).  Under
the assumption that each character was drawn uniformly from its alphabet, three
tests give a probability of what is seen: a chi-squared test of the character counts, a runs test over the halves
of the alphabet, and the correlation of neighbours.  Identifiers, paths and
words fail at least one of them; keys and tokens pass all.

With many strings some random ones fail by chance, and short strings carry
less evidence than long ones.  So the Benjamini-Hochberg procedure sets the
limit for dismissing a string, within each band of lengths: of the strings
dismissed in a band, at most the share ``MISSED`` is expected to be random.
It works on counts per band and per step of probability, a small table
whatever the number of strings.

Everything is column expressions.  Positions are in characters, the end
exclusive.  Null texts count as empty and have no spans; a repeated row has
the same spans as the first.  Columns named ``_known``, ``_strings``, ``_rest``
and ``_spans`` are for this module's use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.texts import saved

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SHORTEST = 20
STRING = rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}"
KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<start: bigint, rank: int, end: bigint, kind: string, value: string>"

HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE62 = "0123456789" + LETTERS
BASE64 = BASE62 + "+/"

MISSED = 0.05
STEPS_PER_UNIT = 10  # steps of probability: one tenth of its natural logarithm
LAST_STEP = 400
REDACTED = "[REDACTED]"
GROUP = 100


def in_groups(items: Column) -> Column:
    """``items`` in arrays of ``GROUP``: adding to an array copies it, which is cheap only while it is short."""
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(GROUP))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.slice(items, at, GROUP))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def state(at: Column, parts: Column, kind: str) -> Column:
    return F.struct(at.cast("bigint").alias("at"), parts.cast(f"array<{kind}>").alias("parts"))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, rank, end, kind, value), one per match of ``pattern``.

    Starts add up the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return state(end, F.concat(done["parts"], F.array(span).cast(f"array<{SPAN}>")), SPAN)

    def add(done: Column, group: Column) -> Column:
        return F.aggregate(group, state(done["at"], F.array(), SPAN), step, lambda more: state(more["at"], F.concat(done["parts"], more["parts"]), SPAN))

    def locate(gaps: Column, values: Column) -> Column:
        pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
        return once(pairs, lambda p: F.aggregate(in_groups(p), state(F.lit(0), F.array(), SPAN), add, lambda done: done["parts"]))

    return F.when(F.regexp_like(text, F.lit(pattern)), locate(F.split(text, pattern, -1), found)).otherwise(F.array().cast(f"array<{SPAN}>"))


def covered(text: Column, spans: Column, cover: Callable[[Column, Column], Column]) -> Column:
    """``text`` with each of ``spans``, which are in order, replaced by what ``cover`` gives for it and the end of those before it.

    A group's part of the text is taken out first, so that each place is looked up in a short text.
    """

    def add(done: Column, group: Column) -> Column:
        end = F.greatest(done["at"], F.array_max(F.transform(group, lambda span: span["end"])))
        piece = F.substring(text, (done["at"] + 1).cast("int"), (end - done["at"]).cast("int"))

        def replaced(piece: Column) -> Column:
            def step(now: Column, span: Column) -> Column:
                gap = F.substring(piece, (now["at"] - done["at"] + 1).cast("int"), F.greatest(span["start"] - now["at"], F.lit(0)).cast("int"))
                return state(F.greatest(now["at"], span["end"]), F.concat(now["parts"], F.array(gap, cover(span, now["at"]))), "string")

            joined = lambda now: state(now["at"], F.concat(done["parts"], F.array(F.array_join(now["parts"], ""))), "string")
            return F.aggregate(group, state(done["at"], F.array(), "string"), step, joined)

        return once(piece, replaced)

    rest = lambda done: F.array(F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    whole = F.aggregate(in_groups(spans), state(F.lit(0), F.array(), "string"), add, lambda done: F.array_join(F.concat(done["parts"], rest(done)), ""))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def tail(z: Column) -> Column:
    """Upper tail probability of the normal distribution (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * F.pow(z, 3), F.lit(700.0))))


def alphabet(value: Column) -> Column:
    """Characters of the narrowest encoding that has all characters of ``value``."""
    return (
        F.when(value.rlike("^[0-9a-f]+$"), HEX_DIGITS)
        .when(value.rlike("^[0-9A-F]+$"), HEX_DIGITS.upper())
        .when(value.rlike("^[A-Za-z]+$"), LETTERS)
        .when(value.rlike("^[A-Z2-7]+$"), BASE32)
        .when(value.rlike("^[A-Za-z0-9]+$"), BASE62)
        .otherwise(BASE64)
    )


def randomness(value: Column) -> Column:
    """Probability, for a random string of its encoding, of test results as extreme as those of ``value``."""

    def battery(x: Column) -> Column:
        s, letters = x["value"], x["letters"]
        n, k = F.length(s).cast("double"), F.length(letters).cast("double")
        characters = F.split(s, "")
        squares = F.aggregate(
            F.array_distinct(characters), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(s, c, F.lit(""))), F.lit(2))
        )
        uniformity = tail((k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))

        place = F.transform(characters, lambda c: F.position(c, letters).cast("double"))
        halves = F.transform(place, lambda p: (p > k / 2).cast("int"))
        high = F.aggregate(halves, F.lit(0), lambda a, h: a + h).cast("double")
        text = F.array_join(halves, "")
        changes = n - F.length(F.replace(text, F.lit("01"), F.lit("0"))) + n - F.length(F.replace(text, F.lit("10"), F.lit("1")))
        expected = 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        runs = 2 * tail(F.abs(changes - expected) / spread)

        mean = (k + 1) / 2
        product = F.aggregate(
            F.zip_with(F.slice(place, 1, F.size(place) - 1), F.slice(place, 2, F.size(place) - 1), lambda a, b: (a - mean) * (b - mean)),
            F.lit(0.0),
            lambda a, v: a + v,
        )
        serial = 2 * tail(F.abs(product) / (F.sqrt(n - 1) * (k * k - 1) / 12))
        return F.least(F.lit(1.0), 3 * F.least(uniformity, runs, serial))

    return F.transform(F.array(F.struct(value.alias("value"), alphabet(value).alias("letters"))), battery)[0]


def band(value: Column) -> Column:
    """Band of lengths: 20 to 31 characters, 32 to 63, 64 to 127, and so on."""
    return F.floor(F.log2(F.length(value))).cast("int")


def findings(docs: DataFrame) -> DataFrame:
    """Add ``_known`` (spans of known forms) and ``_strings`` (others, with band and step of probability)."""
    text = F.coalesce("text", F.lit(""))
    value = lambda s: s["value"]
    assign = F.filter(matches(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    rows = docs.withColumn("_known", F.array_sort(F.concat(assign, matches(text, ACCESS, "access"), matches(text, HEX, "hex"))))
    # Blanks in place of known forms leave the strings beside them, where they are.
    blank = lambda span, at: F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(span["start"], at), F.lit(0)).cast("int"))
    rows = rows.withColumn("_rest", covered(text, F.col("_known"), blank))
    strings = F.filter(matches(F.col("_rest"), STRING, "random"), lambda s: value(s).rlike("[A-Za-z]"))
    step = lambda s: F.least(F.floor(-F.log(randomness(value(s)) + 1e-300) * STEPS_PER_UNIT), F.lit(LAST_STEP)).cast("int")
    tested = F.transform(strings, lambda s: F.struct(s.alias("span"), band(value(s)).alias("band"), step(s).alias("step")))
    return rows.withColumn("_strings", tested).drop("_rest")


def dismissal_steps(strings: DataFrame, missed: float = MISSED) -> dict[int, int]:
    """Per band of lengths, the first step of probability at which strings are dismissed as not random."""
    # Exploding the column itself would make Spark filter on its size first, which computes it twice.
    steps = F.transform("_strings", lambda s: F.struct(s["band"].alias("band"), s["step"].alias("step")))
    counts = strings.select(F.explode(steps).alias("of")).groupBy("of.band", "of.step").count()
    lower = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = counts.withColumns({"rank": F.sum("count").over(lower), "all": F.sum("count").over(Window.partitionBy("band"))})
    passed = ranked.where(F.exp(-F.col("step") / STEPS_PER_UNIT) * F.col("all") <= F.lit(missed) * F.col("rank"))
    return {r.band: r.step for r in passed.groupBy("band").agg(F.min("step").alias("step")).collect()}  # one row per band


def all_spans(limits: dict[int, int]) -> Column:
    """Spans of known forms and of strings not dismissed, in order."""
    def kept(s: Column) -> Column:
        out = F.lit(True)
        for length_band, step in limits.items():
            out = out & ~((s["band"] == length_band) & (s["step"] >= step))
        return out

    return F.array_sort(F.concat("_known", F.transform(F.filter("_strings", kept), lambda s: s["span"])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``known`` and ``spans``, arrays of (start, rank, end, kind, value)."""
    found = saved(findings(docs).drop("text"))
    return found.withColumn("spans", all_spans(dismissal_steps(found))).withColumn("known", F.col("_known")).drop("_known", "_strings")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``REDACTED``; overlapping spans are replaced together."""
    found = findings(docs)
    spans = all_spans(dismissal_steps(found.select("_strings")))

    mark = lambda span, at: F.when(span["start"] >= at, REDACTED).otherwise("")
    return found.withColumn("_spans", spans).withColumn("text", covered(F.col("text"), F.col("_spans"), mark)).select(docs.columns)
