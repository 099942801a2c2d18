import numpy as np
from pyspark.sql import functions as F

from paddock.llm.classifier import classify, document_scores, pool_adjacent


def area(score, label):
    """The chance that a positive scores above a negative, ties counting half."""
    order = np.argsort(score)
    score, label = np.asarray(score)[order], np.asarray(label)[order]
    _, at, n = np.unique(score, return_index=True, return_counts=True)
    ranks = np.repeat(at + (n + 1) / 2, n)
    positive = label.sum()
    return (ranks[label == 1].sum() - positive * (positive + 1) / 2) / (positive * (len(label) - positive))


def test_pooling_gives_the_closest_rising_values():
    assert pool_adjacent(np.array([1.0, 1, 2]), np.array([0.5, 0.1, 0.9])).tolist() == [0.3, 0.3, 0.9]
    assert pool_adjacent(np.array([1.0, 3, 1]), np.array([1.0, 0, 0])).tolist() == [0.2, 0.2, 0.2]


def test_held_out_documents_are_ranked_right(spark, medium):
    rows = document_scores(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out").collect()
    assert area([r.score for r in rows], [r.quality for r in rows]) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (1, "", 2), (None, "a b", 3), (4, "x" * 100_000, 4)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (4, None), (None, 0)], "doc_id long, quality int")
    assert len(classify(spark, docs, labels, "quality", F.lit(True)).collect()) == 4
    assert {r.score for r in classify(spark, docs, labels.limit(0), "quality", F.lit(True)).collect()} == {0.5}
    assert classify(spark, docs.limit(0), labels, "quality", F.lit(True)).collect() == []
