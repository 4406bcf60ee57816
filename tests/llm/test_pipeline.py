"""The corpus pipeline on a small folder."""

import corpus_pipeline


def test_stages_keep_columns_and_drop_junk(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, columns = stage(spark, docs, folder).cache(), docs.columns
        assert docs.columns == columns
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_near_duplicates_keep_documents_whatever_their_ids(spark, tmp_path):
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = [(1, text(1)), (1, text(2)), (None, text(3)), (None, text(4)), (2, text(1)), (3, text(5)), (3, text(5)), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(r.text or "" for r in kept) == ["", *(text(k) for k in range(1, 6))]
