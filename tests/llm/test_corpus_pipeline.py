"""The stages of the corpus pipeline over a small table made up for this test."""

import corpus_pipeline
from tests.llm.test_text_operators import prose


def test_stages_keep_clean_documents(spark, tmp_path):
    rows = [(i, prose(120, i), "en", "a", 1) for i in range(60)]
    rows += [(100, rows[3][1] + " more", "en", "b", 1), (101, None, None, None, None),
             (102, "", "en", "b", 0), (103, prose(40, 900) + rows[5][1][:300], "en", "b", 1)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
        docs = docs.checkpoint()
    texts = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(texts) == {*range(60), 103}
    assert texts[7] == rows[7][1] and len(texts[103]) < len(rows[63][1])


def test_stages_keep_documents_without_id_and_repeated_ones_once(spark, tmp_path):
    texts = [prose(120, i) for i in range(4)]
    docs = spark.createDataFrame(
        [(i, t, "en", "a", 1) for i, t in ((None, texts[0]), (None, texts[1]), (7, texts[2]),
                                           (7, texts[2]), (7, texts[2]), (7, texts[3]))],
        "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert sorted(r["text"] for r in docs.collect()) == sorted(texts), name


def test_stages_change_clean_texts_and_columns_of_their_own_names_not(spark, tmp_path):
    """Made-up documents with replacement characters, a very short text and clashing columns."""
    texts = [prose(60, i) + " \ufffd end" for i in range(5)] + ["Qx"]
    columns = "row int, lang_pred string, score double, kept boolean, domains int"
    docs = spark.createDataFrame(
        [(i, t, "en", "a", len(t), i, "x", 0.5, False, 3) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long, " + columns)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = sorted(map(tuple, docs.collect()))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert sorted(map(tuple, docs.collect())) == rows, name
