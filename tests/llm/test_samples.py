"""Samples of labelled texts that classifiers learn from."""

from trendlake.llm import language, quality, toxicity
from trendlake.llm.texts import labelled_texts


def test_repeated_ids_cannot_fill_a_sample(spark):
    # One id holds most rows of both tables.
    docs = spark.createDataFrame([(7, "same text", "en")] * 500 + [(i, f"text {i}", "de") for i in range(20)] + [(30, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(7, 1)] * 500 + [(i, i % 2) for i in range(20)] + [(30, None)], "doc_id long, toxic int")
    chosen = {r.doc_id for r in labelled_texts(docs, labels, "toxic", 10).select("doc_id").collect()}
    assert len(chosen) == 10
    assert language.fit(docs.where("doc_id = 7")).logs == language.TrigramModel([("same text", "en")]).logs
    assert 0 <= toxicity.fit(docs, labels).score(None) <= 1
    model = quality.fit(docs, labels, "toxic")
    assert 0 < model.score(quality.described([None]))[0] < 1


def test_every_labelled_language_is_learned(spark):
    rows = [(i, "the and not is that a house of", "en") for i in range(5_000)]
    rows += [(5_000, "der die und nicht ist das ein haus", "de"), (5_001, "le la et ne est pas une maison " * 1_000, "fr")]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    assert model.languages == ["de", "en", "fr"]
    guess = lambda text: model.languages[max(range(3), key=model.posterior(text).__getitem__)]
    assert [guess(t) for t in ("das haus ist ein haus", "that is the house", "la maison est une maison")] == model.languages


def test_texts_are_drawn_evenly_over_languages():
    assert language.even_share([620, 145, 129, 106], 2_000) == 620
    assert language.even_share([1_000_000, 1, 5_000, 99], 2_000) == 950
    assert language.even_share([1_000] * 100, 2_000) == language.LEAST
    assert language.even_share([], 2_000) == 0
