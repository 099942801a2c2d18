"""Toxic texts, found by words that resemble known insults even when letters are inserted or left out.

Two words are compared by the runs of four or five letters they share in the
same order, gaps allowed but weighing less.  A support vector machine on that
kernel, with some words as landmarks (Nyström's method), learns from all words
of labelled sentences which ones insult.  Its decision on a word is linear in
the word's runs, so one table of weights per run is all that scoring needs.
A text is judged by its worst words and by the share of words that insult.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from paddock.llm.classifier import bucket
from paddock.llm.frames import slices, stored
from paddock.sources.tables import read_table

DECAY = 0.5  # weight lost with every letter left out of a run
SIZES = (4, 5)  # letters in a run
SPAN = 6  # letters from the first to the last of a run, at most
TABLE_BITS = 18  # runs are hashed to so many bits
LANDMARKS = 512  # half of them the most frequent words, half the most suspicious
WORST = 5  # words of a text whose decisions count each by itself
LEVELS = (-0.5, 0.0, 0.5)  # decisions above which the share of a text's words is taken
TRAIN_DOCUMENTS = 50_000  # labelled texts to learn from, at most
LEAST_SENTENCES = 4
SUMS = 32  # tasks, at most, that the words to learn from are dealt to; each returns 2 MB
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
RIDGE = 0.03  # penalty on the weights of landmarks
MEMO = 1_000_000

START = b"^^"  # begins a word, so that words from two letters on have runs
# Digits count as the letters they are written for.
LETTERS = np.arange(128, dtype=np.uint64)
for digit, letter in zip(b"013457", b"oieast"):
    LETTERS[digit] = letter


def runs(words: list[bytes]):
    """For each way to space the letters of a run: which word, which run, and its weight."""
    text = np.frombuffer((START + START.join(words)).decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = (np.cumsum(text == START[0]) - 1) // len(START)
    text = np.where(text < 128, LETTERS[np.minimum(text, 127)], text)
    for size in SIZES:
        for span in range(size - 1, SPAN):
            inside = np.flatnonzero(owner[:-span] == owner[span:])
            for middle in combinations(range(1, span), size - 2):
                run = text[inside]
                for step in (*middle, span):
                    run = run * np.uint64(1_000_003) + text[inside + step]
                run = run * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)
                yield owner[inside], run.astype(np.int64), DECAY ** (span + 1 - size)


def against(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The product of each word's vector of runs, scaled by its length, with a vector of weights."""
    total, norm = np.zeros(len(words)), np.full(len(words), 1e-9)
    for owner, run, weight in runs(words):
        total += np.bincount(owner, weights[run], len(words)) * weight
        norm += np.bincount(owner, minlength=len(words)) * weight ** 2
    return total / np.sqrt(norm)


def vector(word: bytes) -> np.ndarray:
    """The word's own vector of runs, scaled alike."""
    out, norm = np.zeros(1 << TABLE_BITS), 1e-9
    for _, run, weight in runs([word]):
        np.add.at(out, run, weight)
        norm += len(run) * weight ** 2
    return out / np.sqrt(norm)


class Landmarks:
    """The vectors of some words, kept for the runs that occur in them."""

    def __init__(self, marks: list[bytes]):
        owner, run, value = self._entries(marks)
        self.used, row = np.unique(run, return_inverse=True)
        self.row = np.full(1 << TABLE_BITS, -1)
        self.row[self.used] = np.arange(len(self.used))
        self.vectors = np.zeros((len(self.used), len(marks)), dtype=np.float32)
        np.add.at(self.vectors, (row, owner), value)

    @staticmethod
    def _entries(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, run and scaled weight of every run, word by word."""
        parts = [(owner, run, np.full(len(owner), weight)) for owner, run, weight in runs(words)]
        owner, run, value = (np.concatenate(c) for c in zip(*parts))
        value /= np.sqrt(np.bincount(owner, value ** 2, len(words)) + 1e-9)[owner]
        order = np.argsort(owner, kind="stable")
        return owner[order], run[order], value[order].astype(np.float32)

    def products(self, words: list[bytes]) -> np.ndarray:
        """The kernel between each word and each landmark."""
        owner, run, value = self._entries(words)
        row = self.row[run]
        owner, value, row = owner[row >= 0], value[row >= 0], row[row >= 0]
        out = np.zeros((len(words), self.vectors.shape[1]))
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            out[owner[first]] = np.add.reduceat(self.vectors[row] * value[:, None], first)
        return out

    def table(self, weights: np.ndarray) -> np.ndarray:
        """Weights of the runs, from those of the landmarks."""
        out = np.zeros(1 << TABLE_BITS)
        out[self.used] = self.vectors @ weights
        return out


def equations(marks: Landmarks, words: list[bytes], toxic: np.ndarray, clean: np.ndarray, at: np.ndarray) -> np.ndarray:
    """What the words add to the equations of a Newton step from the weights ``at``, the right side last.

    The loss is the squared hinge; a word counts on both sides, by its share of toxic sentences.
    """
    out = np.zeros((len(at), len(at) + 1))
    for i in range(0, len(words), 200):  # bounds the memory of the products
        x = np.column_stack([marks.products(words[i:i + 200]), np.ones(len(words[i:i + 200]))])
        total, share, decision = (toxic + clean)[i:i + 200], (toxic / (toxic + clean))[i:i + 200], x @ at
        insult = total ** 0.75 * share * (decision < 1)
        harmless = total ** 0.75 * (1 - share) * (decision > -1)
        out[:, :-1] += (x * (insult + harmless)[:, None]).T @ x
        out[:, -1] += x.T @ (insult - harmless)
    return out


def train(words: list[bytes], step: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, float]:
    """Weights of the runs and the offset, with ``words`` as landmarks.

    ``step`` returns the sum of ``equations`` over all words to learn from.
    """
    marks = Landmarks(words)
    values, axes = np.linalg.eigh(marks.products(words))
    kept = values > 1e-6 * values.max()
    basis = np.zeros((len(words) + 1, kept.sum() + 1))
    basis[:-1, :-1] = axes[:, kept] / np.sqrt(values[kept])
    basis[-1, -1] = 1
    w = np.zeros(basis.shape[1])
    for _ in range(50):
        sums = basis.T @ step(basis @ w)
        new = np.linalg.solve(sums[:, :-1] @ basis + RIDGE * np.eye(len(w)), sums[:, -1])
        moved, w = np.abs(new - w).max(), new
        if moved < 1e-6:
            break
    weights = basis @ w
    return marks.table(weights[:-1]), float(weights[-1])


def step_over(words: DataFrame, marks: list[bytes]) -> Callable[[np.ndarray], np.ndarray]:
    """The sum of ``equations`` over a table of word, toxic and clean: each task returns its sums only."""
    def step(at: np.ndarray) -> np.ndarray:
        def run(batches):
            landmarks, out = Landmarks(marks), np.zeros((len(at), len(at) + 1))
            for batch in batches:
                toxic, clean = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (1, 2))
                out += equations(landmarks, batch.column(0).to_pylist(), toxic, clean, at)
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["sums"])

        parts = words.select("word", "toxic", "clean").mapInArrow(run, "sums binary").collect()
        return sum(np.frombuffer(r["sums"]).reshape(len(at), -1) for r in parts)

    return step


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the offset last, of the probability of 1 given rows of decisions."""
    z, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w = w + np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(len(w)), z.T @ (y - p) - 1e-2 * w)
    return w


def plain_words(data: bytes) -> list[bytes]:
    return data.lower().translate(None, PUNCTUATION).split()


def tally(batches):
    """Of a task's sentences, how many toxic and clean ones have each word."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            for sentence in re.split(rb"[.!?\n]+\s", text.as_py()):
                (toxic if label else clean).update(set(plain_words(sentence)))
    words = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(words, pa.binary()), pa.array([toxic[w] for w in words], pa.int64()), pa.array([clean[w] for w in words], pa.int64())],
        names=["word", "toxic", "clean"])


def decisions(docs: DataFrame, keys: list[str], weights: np.ndarray, offset: float) -> DataFrame:
    """``keys`` and ``decision`` for every row: those of the text's worst words from the worst on, then shares of its words.

    A share is the logarithm of how many of the different words lie above one of ``LEVELS``.
    """
    source = docs.select(*keys, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text"))
    names = [*keys, "decision"]

    def run(batches):
        memo: dict[bytes, float] = {}
        none = np.full(WORST, offset - 1.0)  # where a text has fewer words

        def judged(values: np.ndarray) -> list[float]:
            worst = np.concatenate([np.sort(values)[::-1], none])[:WORST]
            return [*worst.tolist(), *(math.log(np.count_nonzero(values > level) / max(len(values), 1) + 0.003) for level in LEVELS)]

        for batch in batches:
            for part in slices(batch):
                texts = [plain_words(t.as_py()) for t in part.column(len(keys))]
                new = list({w for words in texts for w in words if w not in memo})
                if len(memo) + len(new) > MEMO:
                    memo.clear()
                    new = list({w for words in texts for w in words})
                for at in range(0, len(new), 20_000):
                    some = new[at:at + 20_000]
                    memo.update(zip(some, (against(some, weights) + offset).tolist()))
                found = [judged(np.array([memo[w] for w in set(words)])) for words in texts]
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keys))), pa.array(found, pa.list_(pa.float64()))], names=names)

    return source.mapInArrow(run, source.select(*keys).schema.add("decision", ArrayType(DoubleType())))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 likelier) for every row of ``docs``.

    ``labels`` has doc_id and the 0/1 column ``label``; its rows where
    ``learn`` holds are learnt from, at most about ``TRAIN_DOCUMENTS`` of them.
    Null and empty texts score like texts without a suspicious word.  Where the
    labels know only one kind, every score is 0.
    """
    known = labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    part = min(1.0, TRAIN_DOCUMENTS / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))  # at most about the bound
    # Copies of a text would make its rare words look typical of its label.
    sample = stored(spark, docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["text"])
                    .select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.col("label").cast("int").alias("label")),
                    "labelled-texts")
    words = (sample.mapInArrow(tally, "word binary, toxic long, clean long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") + F.col("clean") >= LEAST_SENTENCES))
    words = stored(spark, words.repartition(SUMS), "sentence-words")
    suspicion = F.col("toxic") / (F.col("toxic") + F.col("clean") + 3)
    marks = list(dict.fromkeys(bytes(r["word"]) for order in (suspicion, F.col("toxic") + F.col("clean"))
                               for r in words.orderBy(order.desc(), "word").limit(LANDMARKS // 2).collect()))
    kinds = {r["label"] for r in sample.select("label").distinct().collect()}
    if not marks or len(kinds) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    weights, offset = train(marks, step_over(words, marks))
    measured = decisions(sample, ["label"], weights, offset).collect()
    *slopes, shift = logistic(np.array([r["decision"] for r in measured]), np.array([float(r["label"]) for r in measured]))
    sum_ = sum((F.get("decision", F.lit(i)) * float(slope) for i, slope in enumerate(slopes)), F.lit(float(shift)))
    return decisions(docs, ["doc_id"], weights, offset).select("doc_id", (1 / (1 + F.exp(-sum_))).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones; the rest measure it."""
    scored = score_toxicity(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"), "toxic",
                            bucket("doc_id", 5) != 0)
    return scored.select("doc_id", (bucket("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
