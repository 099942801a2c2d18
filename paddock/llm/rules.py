"""Quality rules that vote, weighed by how reliable they prove to be.

Each rule calls a text good, calls it bad, or abstains.  No labels are needed:
expectation-maximisation finds, from how the rules agree over all documents,
how often each rule is right on good and on bad texts, and with that the
probability that a text is good.  Only the number of documents per combination
of votes enters, so the fit sees every document at a fixed cost.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import map_texts, stored
from paddock.llm.memo import release_tables
from paddock.sources.tables import read_table

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_upper long, n_bangs long, n_bare_symbols long, n_lines long")
SPACES = b" \t\n\v\f\r"
FOLLOWING = bytes(range(0x80, 0xC0))  # bytes that continue a code point
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found more than once."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = upto = 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + width - max(at, upto)
            upto = at + width
    return covered


def measure(data: bytes) -> tuple[int, ...]:
    """The measures of a text in UTF-8 bytes, in the order of ``MEASURES``."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(data.translate(None, SPACES + FOLLOWING)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(data) - len(data.translate(None, UPPER)),
            data.count(b"!!"), data.count(b" | "), len(lines))


def votes() -> list[Column]:
    """What each rule says of a measured text: 1 good, 0 bad, null no opinion.

    Six rules know one fault each and say nothing of texts without it, since
    those may have another; the last takes sides for running prose.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words

    def fault(found: Column) -> Column:
        return F.when(found, 0)

    return [
        fault(F.col("n_symbols") > 0.3 * words),
        fault(F.col("n_repeat_words") > 0.3 * words),
        fault((F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") > 0.3 * F.col("n_lines"))),  # a short text may repeat a line or two
        fault(F.col("n_upper") > 0.3 * F.col("word_chars")),
        fault(F.col("n_bangs") > 0.1 * words),
        fault(F.col("n_bare_symbols") > 0.1 * words),
        F.when(length.between(3, 9) & (F.col("n_symbols") + F.col("n_bangs") < 0.02 * words), 1)
        .when(~length.between(2, 14), 0),
    ]


# How often rules are first taken to say good, bad or nothing, of good and of bad texts.
FIRST = np.array([[0.3, 0.002, 0.698], [0.1, 0.15, 0.75]])


def good_probability(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.85, rounds: int = 300) -> np.ndarray:
    """For each combination of votes (1, 0, or -1 for none), the posterior probability of a good text.

    A rule is described by how often it says good, bad or nothing of either
    kind of text; a fault that few bad texts have, and no good ones, thus
    counts for much, and its absence for little.  The first estimates also
    serve as ten imagined texts, so that "good" keeps its meaning.
    """
    cast = np.stack([patterns == 1, patterns == 0, patterns == -1], axis=2).astype(float)  # pattern, rule, vote
    says = np.repeat(FIRST[None], patterns.shape[1], axis=0)  # rule, kind of text, vote
    for _ in range(rounds):
        score = np.log([prior, 1 - prior]) + np.einsum("prv,rkv->pk", cast, np.log(says))
        posterior = 1 / (1 + np.exp(np.clip(score[:, 1] - score[:, 0], -700, 700)))
        weights = np.stack([posterior, 1 - posterior], axis=1) * counts[:, None]
        tally = np.einsum("prv,pk->rkv", cast, weights) + 10 * FIRST
        updated = tally / tally.sum(axis=2, keepdims=True)
        prior = float(np.clip(weights[:, 0].sum() / counts.sum(), 0.05, 0.99))
        if np.abs(updated - says).max() < 1e-7:
            break
        says = updated
    return posterior


def _voted(measured: DataFrame) -> DataFrame:
    return measured.withColumn("ballot", F.concat(*[F.coalesce(v.cast("string"), F.lit("-")) for v in votes()]))


def _verdicts(spark: SparkSession, voted: DataFrame) -> DataFrame:
    """``voted`` with base_failed, quality and kept, by the fit over all its rows."""
    seen = voted.groupBy("ballot").count().collect()  # at most 3 to the number of rules
    likely = np.empty(0)
    if seen:
        patterns = np.array([[{"1": 1, "0": 0, "-": -1}[c] for c in r["ballot"]] for r in seen])
        likely = good_probability(patterns, np.array([r["count"] for r in seen], dtype=float))
    table = spark.createDataFrame([(r["ballot"], float(p)) for r, p in zip(seen, likely)], "ballot string, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (voted.join(F.broadcast(table), "ballot").drop("ballot").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= 0.5)))


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed, quality (the posterior) and kept for every row of ``docs``.

    base_failed marks texts under 50 words or with over half their words in
    repeated windows of three; they are never kept, and null and empty texts
    are among them.  Others are kept when they are more likely good than bad.
    """
    measured = map_texts(docs, ["doc_id"], "text", lambda: measure, MEASURES)
    return _verdicts(spark, _voted(stored(spark, measured, "quality-measures")))


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with their columns as they were.

    Texts are measured once for the fit and again for the choice, which takes
    less than storing them in between.
    """
    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        release_tables()
        names = [m.split()[0] for m in MEASURES.split(", ")]
        return pd.DataFrame([measure((t or "").encode()) for t in texts], columns=names, dtype="int64")

    measured = docs.select(F.struct(*docs.columns).alias("_row"), measures("text").alias("_m")).select("_row", "_m.*")
    return _verdicts(spark, _voted(measured)).where("kept").select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, with the measures behind the verdict."""
    return judge(spark, read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
