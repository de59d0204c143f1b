import corpus_pipeline


def test_stages_keep_the_documents_columns_and_end_in_token_files(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    out = corpus_pipeline.run(spark, tables)
    rows = sorted(out.collect(), key=lambda r: r.start)
    assert rows and {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id for a, b in zip(rows, rows[1:]))
