"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's algorithm with members that stay where they
are.  The parts of all vectors are dealt to owners, one for each (position of
the part, entry, salt); the salt splits entries with many members.  In every
round the owners add up their members for the new entries, compare the members
with these, and hand on only those that are now nearer to another entry.  The
rest is not shuffled again.  All arithmetic is on integers, so the result does
not depend on how the rows are spread.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import slices, stored
from paddock.llm.groups import join_ids
from paddock.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # steps in a unit
LIMIT = 1 << 26  # components of this many steps or more would not be exact
BLOCK = 4096  # members in a row of the owners' table
OWNER = 1_000_000  # members of an entry for each salt

MEMBERS = "position int, entry int, salt int, moved boolean, sums array<long>, members binary"


def usable(vector: str) -> F.Column:
    """True for vectors that are there, with every component a finite number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def steps(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of (part, component) in whole steps, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(values * SCALE)
    if len(whole) and np.abs(whole).max() >= LIMIT:
        raise ValueError(f"vectors need components below {LIMIT // SCALE} in size")
    return whole.astype(np.int64).reshape(len(column), PARTS, -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lowest of equals, and the squared distance."""
    index = np.zeros(len(parts), dtype=np.int64)
    least = np.square(parts - entries[0]).sum(axis=1)
    for number, entry in enumerate(entries[1:], 1):
        distance = np.square(parts - entry).sum(axis=1)
        closer = distance < least
        index[closer], least[closer] = number, distance[closer]
    return index, least


class Blocks:
    """Members gathered by owner, given out as rows of at most ``BLOCK`` members."""

    def __init__(self, salts: int):
        self.salts, self.turn = salts, 0
        self.held: dict[tuple, list[np.ndarray]] = defaultdict(list)
        self.count: dict[tuple, int] = defaultdict(int)

    def add(self, owner: tuple, parts: np.ndarray) -> Iterator[dict]:
        """``owner`` is (position, entry, salt, moved); a salt of None is chosen when the row is full."""
        for start in range(0, len(parts), BLOCK):
            piece = parts[start:start + BLOCK]
            if self.count[owner] + len(piece) > BLOCK:
                yield self.row(owner)
            self.held[owner].append(piece)
            self.count[owner] += len(piece)

    def row(self, owner: tuple) -> dict:
        parts = np.concatenate(self.held.pop(owner))
        del self.count[owner]
        position, entry, salt, moved = owner
        if salt is None:
            self.turn += 1
            salt = self.turn % self.salts
        return {"position": position, "entry": entry, "salt": salt, "moved": moved,
                "sums": [len(parts), *parts.sum(axis=0).tolist()], "members": parts.astype(np.int32).tobytes()}

    def rest(self) -> Iterator[dict]:
        for owner in list(self.held):
            yield self.row(owner)


def batches_of(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for row in rows:
        yield pa.RecordBatch.from_pylist([row], schema=schema)


ARROW = pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()), ("moved", pa.bool_()),
                   ("sums", pa.list_(pa.int64())), ("members", pa.binary())])


def dealt(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """The parts of all vectors, each to be moved to the owner of its nearest entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(salts)

        def rows() -> Iterator[dict]:
            for batch in batches:
                parts = steps(batch.column(0))
                for position in range(PARTS):
                    index, _ = nearest(parts[:, position], codebooks[position])
                    for entry in np.unique(index).tolist():
                        yield from blocks.add((position, entry, None, True), parts[index == entry, position])
            yield from blocks.rest()

        yield from batches_of(rows(), ARROW)

    return vectors.mapInArrow(run, MEMBERS)


def compared(residents: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """The owners' members after a look at the new entries; ``moved`` marks those that change theirs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = Blocks(salts)

        def rows() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    position, old = row["position"], row["entry"]
                    parts = np.frombuffer(row["members"], dtype=np.int32).astype(np.int64).reshape(row["sums"][0], -1)
                    index, _ = nearest(parts, codebooks[position])
                    for entry in np.unique(index).tolist():
                        owner = (position, entry, row["salt"], False) if entry == old else (position, entry, None, True)
                        yield from blocks.add(owner, parts[index == entry])
            yield from blocks.rest()

        yield from batches_of(rows(), ARROW)

    return residents.mapInArrow(run, MEMBERS)


def settled(spark: SparkSession, members: DataFrame) -> DataFrame:
    """All members at their owners; those that had to be moved there are read from a table of their own."""
    arrived = stored(spark, members.where("moved").repartition("position", "entry", "salt"), "members")
    return members.where("not moved").union(arrived)


def updated(codebooks: np.ndarray, residents: DataFrame) -> np.ndarray:
    """Every entry replaced by the mean of its members, rounded down; entries without members stay."""
    sums = (residents.select("position", "entry", F.posexplode("sums").alias("at", "value"))
            .groupBy("position", "entry", "at").agg(F.sum("value").alias("value")).collect())
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
    for row in sums:  # at most one line for each component of an entry
        totals[row["position"], row["entry"], row["at"]] = row["value"]
    count = totals[:, :, :1]
    return np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), codebooks)


def fit_codebooks(spark: SparkSession, vectors: DataFrame, key: str, vector: str) -> np.ndarray | None:
    """Entries as an array of (part, entry, component), in steps; None without any usable vector.

    The first entries are the parts of the vectors with the smallest keys.
    With fewer than 16 vectors there are as many entries as vectors.
    """
    vectors = vectors.where(usable(vector))
    first = vectors.select(key, vector).orderBy(key, vector).limit(ENTRIES).collect()
    if not first:
        return None
    codebooks = steps(pa.array([r[vector] for r in first], pa.list_(pa.float64()))).transpose(1, 0, 2)
    salts = math.ceil(vectors.count() / OWNER)
    residents = stored(spark, dealt(vectors.select(vector), codebooks, salts).repartition("position", "entry", "salt"), "members")
    codebooks = updated(codebooks, residents)
    held = None
    for _ in range(ROUNDS - 1):
        members = compared(residents, codebooks, salts).persist(StorageLevel.MEMORY_AND_DISK)
        residents = settled(spark, members)
        codebooks = updated(codebooks, residents)
        if held:
            held.unpersist()
        held = members
    held.unpersist()
    return codebooks


def encode_vectors(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` (two hex digits a part) and ``error`` (squared distance in steps) in place of ``vector``.

    Rows without a usable vector are left out; repeated rows are each encoded.
    """
    rows = vectors.where(usable(vector)).drop("code", "error")
    keep = [c for c in rows.columns if c != vector]
    schema = rows.select(*keep).schema.add("code", "string").add("error", "long")
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, 10_000):
                parts = steps(piece.column(len(keep)))
                found = [nearest(parts[:, p], codebooks[p]) for p in range(PARTS)]
                digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
                width = 2 * PARTS
                codes = [digits[i:i + width] for i in range(0, len(digits), width)]
                error = sum(distance for _, distance in found)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:len(keep)], pa.array(codes, pa.string()), pa.array(error, pa.int64())], names=names)

    return rows.select(*keep, vector).mapInArrow(run, schema)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every stored embedding, with the error of all embeddings of its label.

    Embeddings that are null or hold null or non-finite components are left
    out; rows without a label count as one label.
    """
    table = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(spark, table, "vec_id", "embedding")
    if codebooks is None:
        codebooks = np.zeros((PARTS, 1, 0), dtype=np.int64)
    codes = stored(spark, encode_vectors(table, "embedding", codebooks), "codes")
    label = [F.col("label").isNull().alias("no_label"), F.coalesce("label", F.lit(0)).alias("of_label")]
    sums = stored(spark, codes.groupBy(*label).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_ids(codes.select("*", *label), sums, ["no_label", "of_label"], "inner").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
