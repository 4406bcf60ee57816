"""Language of web pages from their text, markup, address and host.

Character trigrams give a likelihood of a page's visible text under each
language.  A first guess from the text alone is then counted, in fractions, by
declared language (the ``lang`` attribute), by address suffix and by host.
The counts tell how far each kind of evidence can be trusted in this very
collection: a declaration that pages of all languages share says little.  A
host's prior leans on that of its registered domain, which leans on that of all
pages, the more so the fewer pages it has.  Each page is left out of the counts
it is judged by.  Bayes' rule joins the four.

Markup is read in one pass, whether its tags are closed or not.

The trigram model is trained on about ``sample`` whole labelled texts, drawn evenly over the languages: all texts of rare ones, and of each at
least ``LEAST`` if it has so many.  So every labelled language can be found.
Null or empty pages and addresses count as evidence of their own kind (none
declared, no host), so every page gets an answer.  Without labelled texts
there are no languages to choose from, and the answer is null.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.texts import from_texts, saved

TEXT_WEIGHT = 0.1  # neighbouring trigrams overlap, so each counts as a fraction of independent evidence
LEAST = 50
PULL = 5.0  # pages' worth of trust in the wider group
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "nav", "header", "footer")}
HIDDEN["!--"] = re.compile("-->")
NAME = re.compile(r"!--|[a-zA-Z]+\b")
ENTITY = re.compile(r"&#?\w+;")
DECLARED = re.compile(r"""\blang\s*=\s*["']?([a-zA-Z]+)""", re.IGNORECASE)


def read_markup(html: str | None) -> tuple[str, str]:
    """Visible text of a page, and the language that its first ``html`` tag declares or an empty string.

    Comments and what the tags in ``HIDDEN`` enclose are left out.  Where their
    end is missing, only the tag itself is.  A ``<`` that nothing closes is text.
    """
    html = html or ""
    parts, declared, endless, at = [], None, set(), 0
    while (start := html.find("<", at)) >= 0:
        parts.append(html[at:start])
        at = start
        name = NAME.match(html, start + 1)
        name = name.group().lower() if name else ""
        if name in HIDDEN and name not in endless:
            if end := HIDDEN[name].search(html, start + 1 + len(name)):
                at = end.end()
                continue
            endless.add(name)
        if (end := html.find(">", start)) < 0:
            break
        if name == "html" and declared is None:
            found = DECLARED.search(html, start, end)
            declared = found.group(1).lower() if found else ""
        at = end + 1
    parts.append(html[at:])
    return ENTITY.sub(" ", " ".join(parts)), declared or ""


def trigrams(text: str | None) -> Counter:
    padded = f" {' '.join((text or '').lower().split())} "
    return Counter(map("".join, zip(padded, padded[1:], padded[2:])))


class TrigramModel:
    """Log likelihood of texts under each of ``languages``."""

    def __init__(self, examples: Iterable[tuple[str | None, str]], counts: dict[str, Counter] | None = None):
        """Learn from (text, language) pairs, beside ``counts`` of trigrams in texts of each language."""
        counts = dict(counts or {})
        for text, language in examples:
            counts.setdefault(language, Counter()).update(trigrams(text))
        self.languages = sorted(counts)
        known = set().union(*counts.values())
        totals = [math.log(counts[k].total() + len(known) + 1) for k in self.languages]
        self.logs = {g: [math.log(counts[k][g] + 1) - t for k, t in zip(self.languages, totals, strict=True)] for g in known}

    def posterior(self, text: str | None) -> list[float]:
        """Probability of each language, all being equally likely beforehand."""
        sums = [0.0] * len(self.languages)
        for gram, n in trigrams(text).items():
            for k, log in enumerate(self.logs.get(gram, ())):
                sums[k] += n * log
        top = max(sums, default=0.0)
        odds = [math.exp(TEXT_WEIGHT * (s - top)) + 1e-12 for s in sums]
        return [o / sum(odds) for o in odds]


def even_share(counts: list[int], total: int) -> float:
    """The most that each language can give of its ``counts`` texts when all together give ``total``."""
    left = float(total)
    for done, n in enumerate(sorted(counts)):
        share = left / (len(counts) - done)
        if n > share:
            return max(share, LEAST)
        left -= n
    return max(counts, default=0)


def fit(docs: DataFrame, sample: int = 2_000) -> TrigramModel:
    """Train on rows of ``docs`` (doc_id, text, lang) with a language."""
    labels = docs.where("doc_id is not null and lang is not null").groupBy("doc_id").agg(F.min("lang").alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("texts"))
    share = even_share([r.texts for r in counts.collect()], sample)  # one row per language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = labels.join(F.broadcast(counts), "label").where(place * F.col("texts") < share).select("doc_id", "label")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    found = from_texts(rows, lambda texts: [[list(trigrams(t).items()) for t in texts]], "grams array<struct<gram: string, n: bigint>>")
    grams = found.select("label", F.inline_outer("grams")).groupBy("label", "gram").agg(F.sum("n").alias("n"))
    learned: dict[str, Counter] = {}
    for r in grams.collect():  # the trigrams of a bounded number of texts
        learned.setdefault(r.label, Counter()).update({r.gram: r.n} if r.gram is not None else {})
    return TrigramModel([], learned)


def evidence(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, html, suffix, domain and host."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select(
        "page_id",
        "html",
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        F.regexp_extract(host, r"([^.]*\.?[^.]*)$", 1).alias("domain"),
        host.alias("host"),
    )


def identify(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """page_id, language, its probability, and text_language (by the text alone) for each page."""

    def read(pages: list[str | None]) -> list[list]:
        texts, declared = zip(*map(read_markup, pages), strict=True)
        return [[model.posterior(t) for t in texts], declared]

    found = saved(from_texts(evidence(pages), read, "by_text array<double>, declared string", text="html"))
    languages = range(len(model.languages))
    if not model.languages:
        none = F.lit(None).cast("string")
        return found.select("page_id", none.alias("language"), F.lit(None).cast("double").alias("probability"), none.alias("text_language"))

    def add_counts(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        """Add the array ``name``: pages per language (in fractions) that share ``keys``, without the page itself."""
        sums = F.array(*[F.sum(F.col("by_text")[k]) for k in languages])
        counts = found.groupBy(*keys).agg(sums.alias(name))
        joined = rows.join(counts, list(keys)) if keys else rows.withColumn(name, F.array(*map(F.lit, counts.first()[0] or [0.0])))
        return joined.withColumn(name, F.zip_with(name, "by_text", lambda all_, own: F.greatest(all_ - own, F.lit(0.0))))

    rows = add_counts(found, "pages")
    for name in ("declared", "suffix", "domain", "host"):
        rows = add_counts(rows, f"{name}_pages", name)

    def pulled(counts: str, wider: list[Column]) -> list[Column]:
        total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
        return [(F.col(counts)[k] + PULL * wider[k]) / (total + PULL) for k in languages]

    everywhere = pulled("pages", [F.lit(1 / len(languages))] * len(languages))
    prior = pulled("host_pages", pulled("domain_pages", everywhere))
    # How much likelier a declaration or suffix is under a language than in general.
    lift = lambda name: [p / q for p, q in zip(pulled(f"{name}_pages", everywhere), everywhere, strict=True)]
    joint = zip(*([F.col("by_text")[k] for k in languages], prior, lift("declared"), lift("suffix")), strict=True)
    scores = F.array(*[F.struct((t * p * d * s).alias("score"), F.lit(name).alias("language")) for (t, p, d, s), name in zip(joint, model.languages, strict=True)])
    rows = rows.withColumn("scores", scores)
    total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + s["score"])
    text_best = F.array_max(F.array(*[F.struct(F.col("by_text")[k].alias("score"), F.lit(n).alias("language")) for k, n in enumerate(model.languages)]))
    return rows.select(
        "page_id",
        F.array_max("scores")["language"].alias("language"),
        (F.array_max("scores")["score"] / total).alias("probability"),
        text_best["language"].alias("text_language"),
    )
