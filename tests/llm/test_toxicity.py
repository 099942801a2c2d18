import numpy as np
from pyspark.sql import functions as F
from test_classifier import area

from paddock.llm.toxicity import Landmarks, against, document_toxicity, equations, score_toxicity, train, vector

# The insults in this file stand for labelled toxic text.
WORDS = [b"idiot", b"moron", b"scum", b"the", b"window", b"station", b"editor", b"more", b"such", b"clever", b"into", b"dot"]


def test_kernel_is_the_product_of_the_vectors():
    for i, word in enumerate(WORDS):
        assert np.allclose(against(WORDS, vector(word)), [vector(w) @ vector(word) for w in WORDS])
        assert np.allclose(against(WORDS, vector(word)), Landmarks(WORDS).products(WORDS)[i], atol=1e-6)


def test_gaps_and_inserted_letters_are_tolerated():
    toxic = np.array([30.0] * 3 + [2.0] * 9)
    clean = np.array([0.0] * 3 + [60.0] * 9)
    weights, offset = train(WORDS, lambda at: equations(Landmarks(WORDS), WORDS, toxic, clean, at))
    decide = lambda *words: against(list(words), weights) + offset
    assert decide(b"idxiot", b"idi0t", b"idot", b"mooron", b"morxon").min() > decide(*WORDS[3:], b"weather", b"garden").max()


def test_held_out_documents_are_ranked_right(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = document_toxicity(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    assert area([r.score for r in rows], [r.toxic for r in rows]) > 0.9
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.95
    languages = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    for language in ("en", "de", "fr", "es"):
        assert np.mean([r.predicted for r in rows if r.toxic and languages[r.doc_id] == language]) > 0.7, language


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 2), (None, "a b", 3), (4, "x" * 100_000, 4)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 0)], "doc_id long, toxic int")
    assert len(score_toxicity(spark, docs, labels, "toxic", F.lit(True)).collect()) == 4
    assert {r.score for r in score_toxicity(spark, docs, labels.limit(0), "toxic", F.lit(True)).collect()} == {0.0}
    assert score_toxicity(spark, docs.limit(0), labels, "toxic", F.lit(True)).collect() == []
