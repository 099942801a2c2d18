import corpus_pipeline


def test_stages_run_on_the_small_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    result = corpus_pipeline.run(spark, small)
    assert result.columns == [*docs.columns, "token_ids"]
    rows = result.collect()
    assert 0 < len(rows) < docs.count()
    assert all(r.n_chars == len(r.text) and len(r.token_ids) > 0 for r in rows)


def test_stages_keep_the_columns_and_take_empty_tables(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.columns == docs.columns and out.count() == 0, name


def test_each_stage_acts_on_just_the_planted_document(spark, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("length(text) > 50").first().text
    clean = {i: " ".join(f"word{i}x{n}" for n in range(80)) for i in range(4)}
    key = "password = Xk29fjQ8szLw01pq"  # made up for the test
    texts = {**clean, 10: clean[1] + " more", 11: f"{clean[2][::-1]} {item} end", 12: f"{clean[3][::-1]} {key}"}
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    docs = stages["near_duplicates"](spark, docs, small)
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 2, 3, 11, 12]
    docs = stages["decontamination"](spark, docs, small)
    assert sorted(r.doc_id for r in docs.collect()) == [0, 1, 2, 3, 12]
    left = {r.doc_id: r.text for r in stages["secrets"](spark, docs, small).collect()}
    assert {i: t for i, t in left.items() if i != 12} == clean
    assert left[12].startswith(clean[3][::-1]) and "Xk29fjQ8szLw01pq" not in left[12]
