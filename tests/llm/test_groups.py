"""Operators that compare rows, against brute force on small made-up tables."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import conversations, language, near_duplicates, similar_vectors
from trendlake.llm.components import components


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_equal_propagation(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable({i for ab in links for i in ab}, links)
    assert got == {i: want[i] for a, b in links if a != b for i in (a, b)}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block", [1_000, 15])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)
    rng = random.Random(2)
    base = [[f"w{rng.randrange(5000)}" for _ in range(120)] for _ in range(6)]
    texts = [None, "", "a b", "A  b\n", "a b c"]
    for words in base:
        for _ in range(15):
            copy = list(words)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(120)] = f"n{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    texts += texts[-3:]
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b", 0)], "doc_id long, text string, id int")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1_000, 10])
def test_similar_vectors_find_links_of_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 32))
    x = np.concatenate([centres, centres[rng.integers(0, 12, 240)] + rng.normal(size=(240, 32)) * 0.2, centres[:1], 3 * centres[1:2]])
    x = x.astype(np.float32).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    useless = [(900, None), (901, []), (902, [0.0] * 32), (903, [None] + [1.0] * 31), (904, [float("nan")] * 32), (905, [1.0, 2.0])]
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows + useless, "vec_id long, embedding array<float>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.97 * near.sum() > 0
    want = smallest_reachable(range(len(x)), np.argwhere(near).tolist())
    assert np.mean([got[i].component_id == want[i] for i in range(len(x))]) > 0.97
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in useless)


@pytest.mark.parametrize("count", [2_000, 1_000_000])
@pytest.mark.parametrize("common", [0.0, 0.9, 0.985])
def test_near_vectors_share_a_key_however_much_all_have_in_common(common, count):
    rng = np.random.default_rng(4)
    rest = rng.normal(size=(9_000, 63))
    rest *= np.sqrt(1 - common**2) / np.linalg.norm(rest, axis=1, keepdims=True)
    aside = rng.normal(size=rest.shape)
    aside -= (aside * rest).sum(axis=1, keepdims=True) / (1 - common**2) * rest
    cosine = 1 - 0.05 / (1 - common**2)
    other = cosine * rest + np.sqrt((1 - cosine**2) * (1 - common**2)) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    x, y = (np.hstack([np.full((len(v), 1), common), v]) for v in (rest, other))
    assert np.allclose((x * y).sum(axis=1), 0.95)
    middle = x[:7_000].mean(axis=0)
    turns = similar_vectors.learn_tables(x[:7_000] - middle, count)
    met = np.any([(((x - middle) @ t > 0) == ((y - middle) @ t > 0)).all(axis=1) for t in turns], axis=0)
    assert met[7_000:].mean() > 0.98


def test_links_are_found_among_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1_500, 32)) / np.sqrt(32) * 0.45
    x = np.concatenate([x, x[:500] + rng.normal(size=(500, 32)) / np.sqrt(32) * 0.28])
    x[:, 0] += 0.9
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - len(x)
    found = similar_vectors.similar_vectors(rows).agg(F.sum("n_links")).first()[0]
    assert 0.98 * links <= found <= links


def test_maximal_conversations_and_rendering(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "bye <|im_end|>")]
    turns += [(4, 0, "user", "other"), (5, 0, "user", "other"), (5, 0, "user", "other"), (6, None, None, None), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chosen = conversations.maximal_conversations(table)
    assert {tuple(r) for r in chosen.collect()} == {(3, 3), (4, 1), (6, 1)}
    texts = {r.conv_id: r.text for r in conversations.render(table, chosen).collect()}
    assert texts[3] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye < |im_end|><|im_end|>\n"
    assert texts[6] == "<|im_start|>unknown\n<|im_end|>\n"
    parts = conversations.render(table, chosen, part_chars=6).where("conv_id = 3").orderBy("part")
    assert "".join(r.text for r in parts.collect()) == texts[3] and parts.count() > 1
    assert conversations.maximal_conversations(table.limit(0)).count() == 0


def test_host_and_markup_decide_where_text_cannot(spark):
    model = language.TrigramModel([("der die und nicht ist das ein haus", "de"), ("the and not is that a house of", "en")])
    pages = [(i, f"http://www.haus.example.de/{i}", '<html lang="de"><p>der die und das haus ist nicht ein</p>') for i in range(20)]
    pages += [(i, f"http://www.house.example.com/{i}", '<html lang="en"><p>the house and that is not of a</p>') for i in range(20, 40)]
    pages += [(40, "http://www.haus.example.de/x", '<html lang="de"><p>123</p>'), (41, None, None), (42, "not an address", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.language for r in language.identify(table, model).collect()}
    assert len(got) == 43 and got[40] == "de"
    assert all(got[i] == ("de" if i < 20 else "en") for i in range(40))
    assert language.identify(table, language.TrigramModel([])).where(F.col("language").isNotNull()).count() == 0


def test_markup_is_read_in_one_pass():
    page = '<!DOCTYPE html><HTML class=x LANG="De-at"><style>p {}</style><p>a &amp; b<!-- <p>no -->c</p><Nav>menu</nav ><script>1 < 2</script>d < e'
    text, declared = language.read_markup(page)
    assert text.split() == ["a", "b", "c", "d", "<", "e"] and declared == "de"
    assert language.read_markup(None) == ("", "") == language.read_markup("")
    for unclosed in ("<nav ", "<nav>", "<!-- ", "<html ", "<", "&a"):
        language.read_markup(unclosed * 300_000)
    assert language.read_markup("<nav>a<nav>b")[0].split() == ["a", "b"]


def test_vectors_of_each_length_are_linked(spark):
    rows = [(i, [1.0, float(i % 2), 0.5]) for i in range(40)] + [(100, [1.0, 2.0]), (101, [2.0, 4.0]), (102, [2.0, -1.0]), (103, [5.0]), (104, [])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert all(got[i] == (19, i % 2) for i in range(40))
    assert [got[i] for i in range(100, 105)] == [(1, 100), (1, 100), (0, 102), (0, 103), (0, 104)]
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert similar_vectors.similar_vectors(none).first().n_links == 0 and similar_vectors.similar_vectors(none.limit(0)).count() == 0
