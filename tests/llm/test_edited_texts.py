"""Texts edited with the start of the next document (documents made up for the tests)."""

from shelfcast.llm import fingerprints


def test_the_next_document_replaces_the_last_quarter(spark):
    rows = [(1, "abcdefgh"), (5, "ijkl"), (9, "mnopqrstuvwx"), (None, "abcdefgh")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    previous = fingerprints.previous_documents(documents).checkpoint()
    found = fingerprints.with_edited_text(documents.selectExpr("doc_id", "coalesce(text, '') text"), previous)
    assert sorted((r.doc_id or 0, r.edited) for r in found.collect()) == [(0, "abcdef"), (1, "abcdefij"), (5, "ijkm"), (9, "mnopqrstuabc")]


def test_texts_of_a_table_are_read_for_one_shuffle(spark, scratch):
    spark.createDataFrame([(k, f"text {k} " * 9) for k in range(50)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    documents = fingerprints.keyed_texts(fingerprints.read_documents(spark, scratch))
    previous = fingerprints.previous_documents(documents).checkpoint()
    found = fingerprints.with_edited_text(documents, previous)
    assert len(found.collect()) == 50
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
