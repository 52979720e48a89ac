import corpus_pipeline


def test_documents_stay_where_no_language_is_given(spark):
    # Made-up documents for the test.
    rows = [(1, "A clean text.", None), (2, "12 34", None), (3, None, None), (4, "Ещё один", None), (5, "...", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]
