"""A quality classifier on statistics of a text: random Fourier features, ridge regression, isotonic calibration.

Cosines of random projections stand in for a Gaussian kernel, so the fit is
linear: every task sums the normal equations of its rows, and only the sums,
whose number is fixed, are gathered.  So all labelled rows count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import map_texts, stored
from paddock.llm.rules import measure
from paddock.sources.tables import read_table

WAVES = 128  # random features
RIDGE = 1e-3  # penalty per training row
WIDTH = 3.0  # of the kernel, in standard deviations
BINS = 1000  # of raw scores, for calibration


def statistics(data: bytes) -> list[float]:
    """Statistics of a text that do not depend on its topic."""
    words, chars, symbols, dup_lines, repeats, upper, bangs, bare, _ = measure(data)
    n, size = max(words, 1), max(len(data), 1)
    return [np.log1p(words), chars / n, symbols / n, dup_lines / (data.count(b"\n") + 1), repeats / n, upper / size,
            bangs / n, bare / n, (size - len(data.translate(None, b"0123456789"))) / size, data.count(b".") / n,
            data.count(b",") / n, data.count(b"\n") / n]


def bucket(doc_id: str, of: int) -> Column:
    """A fold of the row that depends on its id alone."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % of


def pool_adjacent(weights: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``means`` in weighted squares."""
    blocks: list[list[float]] = []
    for w, m in zip(weights, means):
        blocks.append([w, m, 1])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            w2, m2, n2 = blocks.pop()
            w1, m1, n1 = blocks[-1]
            blocks[-1] = [w1 + w2, (w1 * m1 + w2 * m2) / (w1 + w2), n1 + n2]
    return np.concatenate([np.full(int(n), m) for _, m, n in blocks]) if blocks else np.empty(0)


def classify(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier) for every row of ``docs``.

    ``labels`` has doc_id and the 0/1 column ``label``; only its rows where
    ``learn`` holds are learnt from, nulls aside.  Empty and null texts are
    scored like others; without labels every score is 0.5.
    """
    facts = stored(spark, map_texts(docs, ["doc_id"], "text", lambda: lambda t: (statistics(t),), "facts array<double>"), "text-statistics")
    known = labels.where(learn & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("double").alias("label"))
    known = stored(spark, facts.join(known, "doc_id"), "labelled-statistics")

    size = len(statistics(b""))
    moments = known.agg(*[f(F.get("facts", F.lit(i))) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    centre = np.array([moments[2 * i] or 0.0 for i in range(size)])
    scale = np.array([moments[2 * i + 1] or 1.0 for i in range(size)])
    rng = np.random.default_rng(11)
    waves, phases = rng.normal(size=(size, WAVES)) / WIDTH, rng.uniform(0, 2 * np.pi, WAVES)

    def features(rows: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(rows.to_numpy()) - centre) / scale, -10, 10)
        return np.column_stack([np.sqrt(2 / WAVES) * np.cos(x @ waves + phases), np.ones(len(x))])

    def sums(batches):
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            if len(batch):
                z = features(batch["facts"])
                total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"cells": [total.ravel()]})

    cells = (known.mapInPandas(sums, "cells array<double>").select(F.posexplode("cells").alias("at", "part"))
             .groupBy("at").agg(F.sum("part").alias("sum")).collect())  # one per cell of a fixed matrix
    total = np.zeros((WAVES + 1) * (WAVES + 2))
    for c in cells:
        total[c["at"]] = c["sum"]
    total = total.reshape(WAVES + 1, WAVES + 2)
    rows = max(total[-1, -2], 1.0)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * rows * np.eye(WAVES + 1), total[:, -1])

    @F.pandas_udf("double")
    def raw(rows: pd.Series) -> pd.Series:
        return pd.Series(features(rows) @ weights if len(rows) else [], dtype="float64")

    binned = (known.select(F.floor(F.least(F.greatest(raw("facts"), F.lit(-1.0)), F.lit(2.0)) * BINS).alias("bin"), "label")
              .groupBy("bin").agg(F.count("*").alias("n"), F.avg("label").alias("mean")).orderBy("bin").collect())
    knots = np.array([(b["bin"] + 0.5) / BINS for b in binned] or [0.0])
    heights = pool_adjacent(np.array([float(b["n"]) for b in binned]), np.array([b["mean"] for b in binned])) if binned else np.array([0.5])

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(np.interp(features(rows) @ weights, knots, heights) if len(rows) else [], dtype="float64")

    return facts.select("doc_id", score("facts").alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones; the rest measure it."""
    scored = classify(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"), "quality",
                      bucket("doc_id", 3) != 1)
    return scored.select("doc_id", (bucket("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
