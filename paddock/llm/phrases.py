"""Phrases whose words stand together more often than their parts let expect.

Occurrences are counted by dynamic itemset counting.  The texts are dealt to
shards, which are scanned in turn, round and round.  Phrases of all lengths are
counted in the same scans, but a longer phrase only from the scan on after which
both phrases inside it (without its last and without its first word) have
reached the threshold, and for one full cycle.  So every phrase that can be
frequent is counted once in each shard, and most others never.

A phrase that reaches the threshold in all shards together has its share of it
in one shard at least.  That share is what activates longer phrases, since each
shard can be judged by itself.  The scanning tasks look it up in a table of fixed
size, by hash.  Phrases that share a place there with a frequent one are counted
for nothing, but no count is ever wrong.  Counts travel as sorted arrays under
64-bit hashes; the words of the frequent phrases are read in a last scan.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paddock.llm.frames import stored
from paddock.llm.similar import STEP, mixed
from paddock.sources.tables import read_table

LONGEST = 3  # words in a phrase
LEAST = 10  # occurrences of a candidate
SHARE_OF_PART = 50  # percent of a phrase's occurrences inside one longer phrase that make it a mere part
TOP = 2000
SHARDS = 3
SLOT_BITS = 25  # places in the table of active phrases
NEVER = 255
CHUNK = 12_000_000  # bytes of text that a task counts at a time
PART = 2_000_000  # words whose counts a task adds up

BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # not part of any UTF-8 text
TO_BREAK = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
BLOCK_BYTES = 1_000_000  # of text hashed at once

_random = np.random.default_rng(40127)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_VALUES = _random.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)

COUNTS = "part int, length int, keys binary, counts binary, slots binary"


def hashed_words(data: bytes) -> tuple[np.ndarray, ...]:
    """Start, end, hash and piece of every word; words of a piece follow each other without a break."""
    text = np.frombuffer(data, dtype=np.uint8)
    breaks = text == BREAK[0]
    inside = ~(breaks | (text == 32) | (text == 9))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64), starts
    first = np.cumsum(ends - starts) - (ends - starts)
    letters = text[inside]
    place = (np.arange(len(letters)) - np.repeat(first, ends - starts)) % len(PLACE_VALUES)
    hashes = np.add.reduceat(BYTE_VALUES[letters] * PLACE_VALUES[place], first)
    return starts, ends, mixed(hashes), np.searchsorted(np.flatnonzero(breaks), starts)


class Chunk:
    """Texts of one language, and the hashes of their words."""

    def __init__(self, lang: str):
        self.lang = lang
        self.blocks: list[list[bytes]] = [[]]
        self.size = 0

    def add(self, text: bytes) -> None:
        self.blocks[-1].append(text)
        self.size += len(text)
        if self.size >= BLOCK_BYTES * len(self.blocks):
            self.blocks.append([])

    def finish(self) -> None:
        """Find and hash the words, for which the texts are in lower case."""
        found, blocks, before = [], [], 0
        for block in self.blocks:
            data = (BREAK.join(block) + BREAK).lower().translate(TO_BREAK)
            starts, ends, hashes, piece = hashed_words(data)
            found.append((starts + before, ends + before, hashes, piece + before))
            blocks.append(data)
            before += len(data)
        self.data = b"".join(blocks)
        self.starts, self.ends, hashes, self.pieces = map(np.concatenate, zip(*found))
        self.hashes = mixed(hashes ^ np.uint64(xxh3_64_intdigest(self.lang.encode())))

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the hash of the phrase from each word on, and whether it has no break."""
        found = self.hashes
        for length in range(1, LONGEST + 1):
            if length > 1:
                found = mixed(found[:-1] * STEP + self.hashes[length - 1:])
            yield length, found, self.pieces[:len(found)] == self.pieces[length - 1:]

    def spell(self, places: np.ndarray, length: int) -> pa.Array:
        """The phrases of ``length`` words at ``places``, with single spaces."""
        data = self.data
        ends = self.ends[places + length - 1].tolist()
        texts = [data[a:b] for a, b in zip(self.starts[places].tolist(), ends)]
        if length > 1:
            texts = [b" ".join(t.split()) for t in texts]
        return pa.array(texts, pa.binary()).cast(pa.string())


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def planes(keys: np.ndarray) -> bytes:
    """Sorted keys as bytes, the highest bytes of all first, which compresses well."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


class Places:
    """The table of active phrases on its way to the tasks; few places are taken, so it travels compressed."""

    def __init__(self, spark: SparkSession, table: np.ndarray):
        self.sent = spark.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))

    def table(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.sent.value), dtype=np.uint8)


def map_chunks(docs: DataFrame, emit: Callable[..., Iterator[pa.RecordBatch]], schema: str,
               places: Places | None = None) -> DataFrame:
    """``emit`` applied to the texts of ``docs`` (lang, text), in chunks of bounded size, with the table of ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [places.table()] if places else []
        chunks: dict[str, Chunk] = {}
        size = 0

        def emitted() -> Iterator[pa.RecordBatch]:
            for chunk in chunks.values():
                chunk.finish()
                yield from emit(chunk, *table)
            chunks.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                name = lang.as_py()
                if name not in chunks:
                    chunks[name] = Chunk(name)
                data = text.as_py()
                chunks[name].add(data)
                size += len(data)
                if size >= CHUNK:
                    yield from emitted()
                    size = 0
        yield from emitted()

    return docs.mapInArrow(run, schema)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word: lang, phrase, key, count."""
    def emit(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        keys, first, counts = np.unique(chunk.hashes, return_index=True, return_counts=True)
        columns = [pa.array([chunk.lang] * len(keys), pa.string()), chunk.spell(first, 1), pa.array(keys.view(np.int64)),
                   pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "key", "count"])

    counts = map_chunks(docs, emit, "lang string, phrase string, key long, count long")
    return counts.groupBy("lang", "phrase", "key").agg(F.sum("count").alias("count"))


def packed(length: int, hashes: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of phrases with sorted hashes, cut by the first bits of these."""
    part = (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), dtype=np.int64)
    numbers, starts = np.unique(part, return_index=True)
    for number, start, end in zip(numbers.tolist(), starts, [*starts[1:], len(part)]):
        row = {"part": number, "length": length, "keys": planes(hashes[start:end]),
               "counts": counts[start:end].astype("<i8").tobytes(), "slots": None}
        yield pa.RecordBatch.from_pylist([row], schema=ARROW)


ARROW = pa.schema([("part", pa.int32()), ("length", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                   ("slots", pa.binary())])


def summed(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their counts over all rows of one length."""
    rows = [(k, c) for n, k, c in zip(*(table.column(x).to_pylist() for x in ("length", "keys", "counts"))) if n == length]
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, place = np.unique(np.concatenate([from_planes(k) for k, _ in rows]), return_inverse=True)
    counts = np.zeros(len(keys), dtype=np.int64)
    np.add.at(counts, place, np.concatenate([np.frombuffer(c, dtype="<i8") for _, c in rows]))
    return keys, counts


def scan(docs: DataFrame, step: int, active: Places, bits: int, share: int) -> DataFrame:
    """Counts of the phrases that are active in this scan, with the places of those that reach their share."""
    def emit(chunk: Chunk, reached: np.ndarray) -> Iterator[pa.RecordBatch]:
        inner = None
        for length, hashes, whole in chunk.phrases():
            if length > 1:
                first = np.maximum(inner[:-1], inner[1:]).astype(np.int64) + 1
                keys, counts = np.unique(hashes[whole & (first <= step) & (step < first + SHARDS)], return_counts=True)
                yield from packed(length, keys, counts, bits)
            if length < LONGEST:
                inner = reached[slot(hashes)]  # the scan in which each phrase reached its share

    def add(key: tuple, table: pa.Table) -> pa.Table:
        rows = []
        for length in range(2, LONGEST + 1):
            keys, counts = summed(table, length)
            slots = np.unique(slot(keys[counts >= share])).astype("<u4").tobytes()
            rows.append({"part": key[0].as_py(), "length": length, "keys": planes(keys),
                         "counts": counts.astype("<i8").tobytes(), "slots": slots})
        return pa.Table.from_pylist(rows, schema=ARROW)

    return map_chunks(docs, emit, COUNTS, active).groupBy("part").applyInArrow(add, COUNTS)


def frequent(counts: DataFrame, shared: np.ndarray, least: int) -> DataFrame:
    """Phrases with ``least`` occurrences in all scans together, and the shard that holds the fewest."""
    places = Places(counts.sparkSession, shared)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Only what reached its share in some shard can have reached the whole."""
        likely = places.table() > 0
        for batch in batches:
            for row in batch.to_pylist():
                keys, numbers = from_planes(row["keys"]), np.frombuffer(row["counts"], dtype="<i8")
                keep = likely[slot(keys)]
                row |= {"keys": planes(keys[keep]), "counts": numbers[keep].tobytes(), "slots": None}
                yield pa.RecordBatch.from_pylist([row], schema=ARROW.append(pa.field("shard", pa.int32())))

    def add(table: pa.Table) -> pa.Table:
        found = []
        for length in range(2, LONGEST + 1):
            rows = [r for r in table.to_pylist() if r["length"] == length]
            keys = np.concatenate([np.zeros(0, np.uint64), *(from_planes(r["keys"]) for r in rows)])
            numbers = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(r["counts"], dtype="<i8") for r in rows)])
            shards = np.repeat([r["shard"] for r in rows], [len(r["keys"]) // 8 for r in rows]).astype(np.int32)
            order = np.lexsort((numbers, keys))
            keys, first = np.unique(keys[order], return_index=True)
            totals = np.add.reduceat(numbers[order], first) if len(first) else numbers
            keep = totals >= least
            found.append(pa.table({"length": pa.array(np.full(keep.sum(), length, dtype=np.int32)),
                                   "key": pa.array(keys[keep].view(np.int64)), "count": pa.array(totals[keep]),
                                   "shard": pa.array(shards[order][first][keep])}))
        return pa.concat_tables(found)

    likely = counts.mapInArrow(sift, COUNTS + ", shard int")
    return likely.groupBy("part").applyInArrow(add, "length int, key long, count long, shard int")


def marked(keys: DataFrame) -> np.ndarray:
    """The places of ``keys`` in the table of active phrases; their number is bounded by its size."""
    place = F.shiftrightunsigned("key", 64 - SLOT_BITS).cast("int").alias("slot")
    return keys.select(place).distinct().toArrow().column(0).to_numpy()


def spelled(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` (length, key, count, shard) with lang and phrase.

    A phrase is read in one shard only, that where it is rarest.  Two places in
    the table, from either end of its hash, let few others pass.
    """
    ends = F.array(F.shiftrightunsigned("key", 64 - SLOT_BITS), F.col("key").bitwiseAND((1 << SLOT_BITS) - 1))
    marks = phrases.select(F.explode(ends.cast("array<int>")).alias("slot"), "shard").distinct().toArrow()
    table = np.zeros(1 << SLOT_BITS, dtype=np.uint8)
    np.bitwise_or.at(table, marks.column(0).to_numpy(), np.left_shift(1, marks.column(1).to_numpy()).astype(np.uint8))
    places = Places(docs.sparkSession, table)

    def names_in(shard: int) -> DataFrame:
        def emit(chunk: Chunk, table: np.ndarray) -> Iterator[pa.RecordBatch]:
            likely = (table >> shard) & 1
            for length, hashes, whole in chunk.phrases():
                if length == 1:
                    continue
                low = (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
                at = np.flatnonzero(whole & (likely[slot(hashes)] & likely[low] > 0))
                keys, first = np.unique(hashes[at], return_index=True)
                columns = [pa.array([length] * len(keys), pa.int32()), pa.array(keys.view(np.int64)),
                           pa.array([chunk.lang] * len(keys), pa.string()), chunk.spell(at[first], length)]
                yield pa.RecordBatch.from_arrays(columns, names=["length", "key", "lang", "phrase"])

        return map_chunks(shard_of(docs, shard), emit, "length int, key long, lang string, phrase string", places)

    names = reduce(DataFrame.union, map(names_in, range(SHARDS)))
    return names.groupBy("length", "key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase")).join(
        phrases, ["length", "key"])


def shard_of(docs: DataFrame, number: int) -> DataFrame:
    return docs.where(F.pmod(F.xxhash64("text"), F.lit(SHARDS)) == number)


def count_phrases(spark: SparkSession, docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """All phrases with ``least`` occurrences (lang, phrase, length, count), and the number of words of each lang.

    ``docs`` has lang and text.  Null texts are empty; a null lang is ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(SLOT_BITS, max(0, math.ceil(math.log2(size / 6 / PART)))) if size > 6 * PART else 0
    share = math.ceil(least / SHARDS)
    reached = np.full(1 << SLOT_BITS, NEVER, dtype=np.uint8)
    shared = np.zeros(1 << SLOT_BITS, dtype=bool)  # places of all phrases that reached their share
    words, scans = [], []
    step = last = 0
    while step <= last:
        shard = shard_of(docs, step % SHARDS)
        new = []
        if step:
            active = Places(spark, reached)
            counts = stored(spark, scan(shard, step, active, bits, share), "phrases")
            scans.append(counts.withColumn("shard", F.lit(step % SHARDS)))
            for row in counts.select("length", "slots").toLocalIterator():
                places = np.frombuffer(row["slots"], dtype="<u4")
                shared[places] = True
                if row["length"] < LONGEST:
                    new.append(places)
        if step < SHARDS:
            words.append(stored(spark, count_words(shard), "words"))
            new.append(marked(words[-1].where(F.col("count") >= share)))
        places = np.unique(np.concatenate([np.zeros(0, np.int64), *new])).astype(np.int64)
        places = places[reached[places] == NEVER]
        reached = reached.copy()
        reached[places] = step
        if len(places):
            last = step + SHARDS
        last = max(last, SHARDS - 1)
        step += 1
    all_words = reduce(DataFrame.union, words)
    total = all_words.groupBy("lang").agg(F.sum("count").alias("n"))
    single = all_words.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    single = single.select("lang", "phrase", F.lit(1).alias("length"), "count")
    longer = stored(spark, frequent(reduce(DataFrame.union, scans), shared, least), "frequent")
    return single.union(spelled(docs, longer).select("lang", "phrase", "length", "count")), total


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words and more with their lowest-scoring cut: lang, phrase, a, l, r, score.

    Cut in two, a phrase scores 1,000,000 a^2 / (l r), rounded down, for its own
    count a and those of its parts.  Phrases that mostly stand inside one longer
    phrase are left out.
    """
    phrases = counts.where("length > 1").withColumnRenamed("count", "a")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
                "right", F.expr("substring(phrase, length(`left`) + 2)")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    exact = "cast({} as decimal(15,0))".format
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})")
    best = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .groupBy("lang", "phrase", "length", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.expr("""flatten(transform(sequence(2, length - 1), n -> transform(sequence(1, length - n + 1),
                      i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    around = (phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    part = F.coalesce(100 * F.col("around") >= SHARE_OF_PART * F.col("a"), F.lit(False))
    return best.join(around, ["lang", "phrase"], "left").where(~part).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(spark: SparkSession, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best-scoring phrases of each language, with the counts behind the score.

    Null and empty texts have no words, documents without a language are
    ``und``, and repeated documents count each time.
    """
    counts, total = count_phrases(spark, docs)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    near = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    found = scored(stored(spark, counts, "phrase-counts")).withColumn("near", near).where(F.col("near") <= top)
    return (found.withColumn("rank", rank).where(F.col("rank") <= top).join(total, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(spark, read_table(spark, root, "documents"))
