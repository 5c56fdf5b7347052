"""The stages together, on given documents and on odd made-up rows."""

import corpus_pipeline
from vaultspark.llm.near_duplicates import without_near_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_end_in_tokens(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns and 0.5 * n < docs.count() < n, name
    assert {"doc_id", "token_ids"} <= set(corpus_pipeline.run(spark, sf001).columns)


def test_odd_rows(spark):
    good = "Plain words that make up a harmless sentence, long enough to pass every rule there is."
    rows = [(1, good, "en", "a", 1), (1, good, "en", "a", 1), (2, good, None, None, None), (None, good + " More.", None, None, None),
            (3, None, None, "b", None), (4, "", "en", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    # Columns that share their names with what the stages work out stay as they are.
    extra = docs.selectExpr("*", "'mine' as n_words", "'own' as secrets", "7 as kept", "8 as size", "9 as row")
    for _, stage in corpus_pipeline.STAGES[:4]:
        extra = stage(spark, extra, "")
        assert extra.columns == [*docs.columns, "n_words", "secrets", "kept", "size", "row"]
        assert {tuple(r)[5:] for r in extra.collect()} == {("mine", "own", 7, 8, 9)}
    assert sorted((r.doc_id, r.text or "") for r in without_near_duplicates(docs).collect()) == [(1, good), (3, ""), (4, "")]
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, "")
        assert all(r.token_ids for r in table.collect())
