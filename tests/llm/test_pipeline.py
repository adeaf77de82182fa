import corpus_pipeline


def test_each_stage_keeps_one_of_each(spark, documents):
    long = " ".join(f"word{i % 97} and more" for i in range(300))
    texts = [None, "12345 !!!", "The same text.", "the SAME text.", long, long + " end", "Another text altogether."]
    docs = documents(texts).selectExpr("*", "'en' AS lang")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, "").cache()
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[2, 3, 4, 5, 6], [3, 4, 5, 6], [3, 4, 6]]
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {3, 4, 6}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(["x"]).selectExpr("*", "'en' AS lang").limit(0), "").count() == 0, name


def test_missing_and_repeated_ids(spark):
    long = " ".join(f"word{i % 97} and more" for i in range(300))
    rows = [(5, "A"), (7, "A"), (5, "B"), (None, "C"), (None, "C"), (None, "B"), (8, "D"), (8, "D")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_copies(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r.text) == [(7, "A"), (5, "B"), (None, "C"), (8, "D")]
    rows = [(3, long), (3, long), (None, long + " end"), (9, long), (3, "Another text altogether."), (None, "Short."),
            (None, "Short.")]
    kept = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, docs.schema), "").collect()
    assert sorted(kept, key=lambda r: r.text) == [(3, "Another text altogether."), (None, "Short."), (3, long)]


def test_documents_without_language_labels(spark, documents, odd_texts):
    docs = documents(odd_texts).selectExpr("*", "cast(null AS string) AS lang")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [
        i for i, text in enumerate(odd_texts) if any(c.isalpha() for c in text or "")]
