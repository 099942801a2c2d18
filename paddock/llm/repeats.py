"""Passages that occur more than once anywhere in a corpus, down to single bytes.

Of every 200-byte string one position is picked by its content alone: where the
hash of the following 80 bytes is smallest.  Strings that follow each other
mostly pick the same position, so a text falls into runs of about 60 strings,
and equal strings always pick equal positions.  Hence:

* a run whose picked 80 bytes occur nowhere else holds no repeated string;
* a run that occurs again as a whole holds nothing but repeated strings;
* the runs that remain, at the edges of repeated passages, are cut into blocks of
  16 strings at fixed distances from the picked position, and judged in the same
  way by the bytes that all strings of a block share;
* only the strings of the blocks that remain are compared one by one.

All comparisons are counts of 64-bit hashes, added up before every shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import slices, stored
from paddock.llm.groups import join_ids
from paddock.llm.similar import mixed
from paddock.sources.tables import read_table

LENGTH = 200
PICK = 80
BLOCK = 16  # strings that are judged together at the edge of a repeat
PIECE = 1 << 19  # bytes of a text that are looked at together

_random = np.random.default_rng(20240301)
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number, and of its inverse, for all places of a piece."""
    size = PIECE + 2 * LENGTH
    one = np.ones(1, dtype=np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(size, base, dtype=np.uint64)]))
                 for base in (STEP, pow(STEP, -1, 1 << 64)))


class Hashes:
    """Hashes of any parts of a piece of text, equal for equal bytes."""

    def __init__(self, piece: bytes):
        up, self.down = powers()
        values = BYTE_VALUES[np.frombuffer(piece, dtype=np.uint8)] * up[:len(piece)]
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.down[start] + (stop - start).astype(np.uint64))


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks both ways."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks, axis=1).ravel()
    before = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:n], after[width - 1:width - 1 + n])


def runs(text: bytes):
    """First and last string (by start) of every run, its picked position, and the hashes of its picked and of all its bytes."""
    for at in range(0, len(text) - LENGTH + 1, PIECE):
        piece = text[at:at + PIECE + LENGTH - 1]
        if len(piece) < LENGTH:
            break
        hashes = Hashes(piece)
        starts = np.arange(len(piece) - PICK + 1)
        grams = hashes.of(starts, starts + PICK)
        places = np.uint64((1 << 20) - 1)
        picked = (least(grams & ~places | starts.astype(np.uint64), LENGTH - PICK + 1) & places).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]]))
        last = np.append(first[1:], len(picked)) - 1
        yield (first + at, last + at, picked[first] + at, grams[picked[first]].view(np.int64),
               hashes.of(first, last + LENGTH).view(np.int64))


def blocks(text: bytes, first: int, last: int, pick: int):
    """The strings that start from ``first`` to ``last`` in blocks, described as ``runs`` describes runs.

    A block is known by the bytes that all its strings share, also where the
    run holds only some of them: equal strings lie in blocks that share these.
    """
    number = np.arange((pick - last) // BLOCK, (pick - first) // BLOCK + 1)
    low, high = np.maximum(pick - (number + 1) * BLOCK + 1, first), np.minimum(pick - number * BLOCK, last)
    hashes = Hashes(text[first:last + LENGTH])
    core = pick - number * BLOCK - first, pick - (number + 1) * BLOCK + 1 + LENGTH - first
    return (low, high, np.full(len(number), pick), mixed(hashes.of(*core) + number.astype(np.uint64)).view(np.int64),
            hashes.of(low - first, high - first + LENGTH).view(np.int64))


def strings(text: bytes, first: int, last: int, pick: int):
    """Start and hash of the strings that start from ``first`` to ``last``."""
    starts = np.arange(last - first + 1)
    return starts + first, Hashes(text[first:last + LENGTH]).of(starts, starts + LENGTH).view(np.int64)


def merged(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans joined, in order."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], span["stop"])
        else:
            out.append(dict(span))
    return out


def remove(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes in ``spans``, and how many separate stretches that removed."""
    kept, at, count = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not count:
            kept.append(text[at:start])
            count += 1
        at = max(at, stop)
    return b"".join(kept) + text[at:], count


PARTS = "row long, first long, last long, pick long, core long, name long"


def judge(spark: SparkSession, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans (row, start, stop) of the parts that occur again as a whole, and the undecided parts, one of each kind.

    ``parts`` are runs or blocks of strings: ``core`` is the hash of bytes that
    all strings of a part hold, ``name`` that of all its bytes.
    """
    cores = stored(spark, parts.groupBy("core").agg(F.count("*").alias("n"), F.min("name").alias("low"), F.max("name").alias("high"))
                   .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "shared-cores")
    shared = stored(spark, join_ids(parts, cores, "core", "inner"), "shared-parts")
    names = stored(spark, shared.where("mixed").groupBy("core", "name").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "pick")).alias("one")), "part-names")
    again = names.where("n > 1").select("core", "name", F.lit(True).alias("again"))
    whole = shared.where("not mixed").select("row", "first", "last").union(
        shared.where("mixed").join(again, ["core", "name"]).select("row", "first", "last"))
    return whole.select("row", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("stop")), names.select("one.*")


def divide(spark: SparkSession, source: DataFrame, parts: DataFrame, how: Callable, schema: str) -> DataFrame:
    """What ``how`` makes of every part (row, first, last, pick), given the text of its row in ``source``."""
    lists = stored(spark, parts.groupBy("row").agg(F.collect_set(F.struct("first", "last", "pick")).alias("parts")), "edge-parts")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for row, text, edges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                text = text.as_py()
                for edge in edges.as_py():
                    columns = how(text, edge["first"], edge["last"], edge["pick"])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.full(len(columns[0]), row), *columns)], names=names)

    return (join_ids(source.select("row", "text"), lists, "row", "inner", F.size("parts")).select("row", "text", "parts")
            .mapInArrow(run, schema))


def cut_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the bytes left when repeated passages are removed.

    A byte goes if some 200-byte string over it also starts anywhere else, in
    the same text or another.  Returns doc_id, n_bytes, n_removed, n_spans and
    kept (binary, which may cut a character in two).  Null texts are empty;
    repeated rows repeat each other's text and so lose it.
    """
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))  # equal rows share a number, and their fate

    def find(batches):
        for batch in batches:
            for part in slices(batch):
                for row, text in zip(part.column(0).to_pylist(), part.column(1)):
                    for columns in runs(text.as_py()):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.full(len(columns[0]), row), *columns)],
                                                         names=["row", "first", "last", "pick", "core", "name"])

    found = stored(spark, source.where(F.length("text") >= LENGTH).select("row", "text").mapInArrow(find, PARTS), "text-runs")
    long_spans, edges = judge(spark, found)
    short_spans, edges = judge(spark, stored(spark, divide(spark, source, edges, blocks, PARTS), "edge-blocks"))
    single = stored(spark, divide(spark, source, edges, strings, "row long, at long, hash long"), "edge-strings")
    twice = stored(spark, single.groupBy("hash").count().where("count > 1").select("hash"), "repeated-strings")
    spans = long_spans.union(short_spans).union(join_ids(single, twice, "hash", "inner").select("row", "at", F.col("at") + LENGTH))

    def merge(batches):
        for batch in batches:
            for part in slices(batch, 100):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([merged(s.as_py()) for s in part.column(1)], part.schema.types[1])],
                                                 names=["row", "spans"])

    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = stored(spark, spans.mapInArrow(merge, spans.schema), "repeated-spans")

    schema = docs.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                texts = [t.as_py() for t in part.column(1)]
                done = [remove(t, [(s["start"], s["stop"]) for s in spans.as_py() or ()]) for t, spans in zip(texts, part.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([len(t) - len(kept) for t, (kept, _) in zip(texts, done)], pa.int64()),
                     pa.array([n for _, n in done], pa.int64()), pa.array([kept for kept, _ in done], pa.binary())], names=schema.names)

    return join_ids(source, spans, "row", "left", F.size("spans")).select("doc_id", "text", "spans").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without the passages that occur more than once in the corpus."""
    return cut_repeats(spark, read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
