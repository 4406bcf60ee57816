"""Line dedup, spelling groups and ranked search against plain computation; all texts are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from trendlake.lake import new_run_folder
from trendlake.llm import lexical_search, line_dedup, spelling
from trendlake.llm.cuckoo import CuckooFilter

TEXTS = "doc_id bigint, text string"
LOWER = {code: code + 32 for code in range(65, 91)}


def test_filter_reports_every_key_it_holds():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**63, 60_000, dtype=np.uint64))
    held, gone, never = hashes[:15_000], hashes[15_000:30_000], hashes[30_000:]
    kept = CuckooFilter(1 << 13)  # 32,768 places for 30,000 keys
    kept.add(gone)
    kept.add(held)
    kept.remove(gone)
    again = CuckooFilter(1 << 13, *kept.state())
    assert again.may_hold(held).all()
    assert again.may_hold(never).mean() < 0.001
    assert np.count_nonzero(again.marks) + len(again.rest) == len(held)


def test_full_filter_keeps_keys_without_a_place():
    hashes = np.random.default_rng(2).integers(0, 2**63, 100, dtype=np.uint64)
    kept = CuckooFilter(16)
    kept.add(hashes)
    assert len(kept.rest) >= 36 and kept.may_hold(hashes).all()
    kept.remove(hashes)
    assert not kept.marks.any() and not len(kept.rest)


def plain_lines(docs):
    """Lines and lines dropped of each document, and the text left."""
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out)


def line_texts(ids, seed):
    chance = random.Random(seed)
    pool = [f"{'Made-up line' if n % 2 else 'made-UP line'} {n // 2} é" for n in range(60)] + ["short", "", "exactly 10", "  exactly 10\r"]
    return [(i, "\n".join(chance.choices(pool, k=chance.randrange(1, 9)))) for i in ids]


def test_lines_stay_in_the_first_document_and_come_back_after_removals(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 8)  # several shards, which grow once
    first, second = line_texts(range(20, 60), 1) + [(7, None), (8, "")], line_texts(range(40), 2)[:20]
    run = new_run_folder(spark, "lines")
    frame = lambda rows: spark.createDataFrame(rows, TEXTS)
    cleaned = lambda rows, index: sorted(tuple(r) for r in line_dedup.drop_repeated_lines(frame(rows), index).collect())
    second = [(100 + i if i in (7, 8) else i, text) for i, text in second]
    one = line_dedup.add_documents(spark, line_dedup.LineIndex(), line_dedup.references(frame(first)), f"{run}/1")
    both = line_dedup.add_documents(spark, one, line_dedup.references(frame(second)), f"{run}/2")
    assert cleaned(first, one) == plain_lines(first)
    assert cleaned(first + second, both) == plain_lines(first + second)
    left = line_dedup.remove_documents(spark, both, frame(second), f"{run}/3")
    assert cleaned(first, left) == plain_lines(first)
    assert left.filters(spark).agg({"held": "sum"}).first()[0] == left.counts(spark).count()
    again = line_dedup.add_documents(spark, left, line_dedup.references(frame(second)), f"{run}/4")
    assert cleaned(first + second, again) == plain_lines(first + second)


def test_lines_of_an_empty_table_and_of_repeated_rows(spark):
    run = new_run_folder(spark, "lines")
    empty = spark.createDataFrame([], TEXTS)
    index = line_dedup.add_documents(spark, line_dedup.LineIndex(), line_dedup.references(empty), f"{run}/1")
    assert line_dedup.drop_repeated_lines(empty, index).collect() == []
    rows = [(1, "a line of text"), (1, "a line of text"), (2, "A line of text\nb"), (None, "a line of text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], TEXTS + ", keys string")
    index = line_dedup.add_documents(spark, index, line_dedup.references(docs), f"{run}/2")
    found = Counter(tuple(r) for r in line_dedup.drop_repeated_lines(docs, index).collect())
    assert found == Counter([(1, 1, 0, rows[0][1])] * 2 + [(2, 2, 1, "b"), (None, 1, 0, rows[3][1])])


def near(a, b):
    """Whether one inserted, deleted or replaced character makes the words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(words):
    nears = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in nears.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}
    out = []
    for w in words:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, words[w], len(nears[w]), words[form[w]] if w in form else None))
    return sorted(out)


@pytest.mark.parametrize("letters", ["ab", "abé𝄞"])
def test_spelling_groups_equal_plain_comparison(spark, letters):
    chance = random.Random(3)
    words = {"".join(chance.choices(letters, k=chance.randrange(1, 9))): 10 ** chance.randrange(5) for _ in range(250)}
    got = spelling.group_spellings(spark.createDataFrame(list(words.items()), "word string, n bigint").repartition(5))
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == plain_groups(words)


def test_words_are_counted_over_all_texts(spark):
    docs = [(1, "Straßen STRASSEN strassen, kurz"), (2, None), (2, ""), (3, "straßen×÷ strassen"), (None, "x" * 50_000 + " " + "X" * 50_000)]
    counted = spelling.count_words(spark.createDataFrame(docs, TEXTS))
    assert {r.word: r.n for r in counted.collect()} == {"strassen": 3, "x" * 50_000: 2}
    rows = {r.word: r for r in spelling.group_spellings(counted).collect()}
    assert len(rows) == 2 and all(r.form is None and r.root == r.word and r.n_near == 0 for r in rows.values())
    assert spelling.group_spellings(counted.limit(0)).collect() == []


def test_shared_sets_add_up_to_the_items():
    chance = random.Random(4)
    phrases = [[b"the", b"cat", b"sat", b"on", b"the", b"mat"], [b"on", b"a", b"dark", b"night"]]
    items = [Counter(chance.choice(phrases) + chance.choices([b"a", b"dark", b"cat", b"x", b"y", b"z"], k=2)) for _ in range(40)]
    terms, sets, parts = lexical_search.share(items)

    def whole(part):
        number, times = part
        if number < len(terms):
            return Counter({terms[number]: times})
        return sum((whole(p) for p in sets[number - len(terms)]), Counter())

    assert [sum(map(whole, item), Counter()) for item in parts] == items
    assert sum(map(len, sets)) + sum(map(len, parts)) < 0.6 * sum(map(len, items))


def plain_search(docs, items, best):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    counts = [(i, terms(text)) for i, text in docs if i is not None]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, asked in ((i, terms(text)) for i, text in items.items()):
        scores = []
        for i, c in counts:
            norm = 75 + 25 * c.total() * n_docs // total if total else 0
            shares = {t: 10**9 * c[t] // (1000 * c[t] + 12 * norm) for t in asked if c[t]}
            score = sum(asked[t] * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * s for t, s in shares.items())
            scores += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1_000, 3])
def test_search_equals_plain_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    chance = random.Random(5)
    words = ["The", "the", "cat", "Ärger", "ärger", "x1", "mat", "sat", "日本"]
    text = lambda most: "".join(chance.choice(words) + chance.choice(" ,-\n") for _ in range(chance.randrange(most)))
    docs = [(i, text(30)) for i in range(300)] + [(400 + i, "cat mat") for i in range(30)] + [(7, "cat mat"), (500, None), (None, "cat")]
    items = {i: text(8) for i in range(12)}
    asked = [*items.items(), (0, items[0]), (98, None), (99, "")]
    got = lexical_search.search(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(asked, "item_id bigint, text string"), best=20)
    assert sorted(tuple(r) for r in got.collect()) == plain_search(docs, items, 20)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "cat")], TEXTS), spark.createDataFrame([(1, "cat")], "item_id bigint, text string")
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
