"""Removal of passages that an earlier document holds as well.

The suffixes of all texts (word by word) are split into groups by their first
words.  Prefixes that begin too many suffixes for the memory of a task are
followed for one more word, and so on; small groups are put together.  Below
its prefix, each group is a subtree of the corpus' suffix tree.  Its nodes at a
depth of 13 words are the repeated passages of that length, and the smallest
document of a node keeps the passage.  Longer repeats are runs of such nodes.
Nodes above that depth decide nothing and are not built; each path is known by
a 64-bit hash.  Passages that alone fill a group are counted row by row instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import slices, stored
from paddock.llm.groups import join_ids
from paddock.llm.phrases import BREAK, from_planes, hashed_words, planes
from paddock.llm.similar import STEP, mixed
from paddock.sources.tables import read_table

LENGTH = 13  # words in the shortest repeat
GROUP = 2_000_000  # suffixes that a task holds
CHUNK = 8_000_000  # bytes of text whose suffixes are dealt at a time
DEEPER, ALONE = -1, -2  # prefixes that are followed further, and those of full length that are still too many
BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")

PACKED = "part long, keys binary, docs binary, starts binary"
ARROW = pa.schema([("part", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary())])


class Suffixes:
    """The suffixes of some texts that have ``LENGTH`` words or more, with the hashes of their beginnings."""

    def __init__(self, docs: list[int], texts: list[bytes], every: int):
        data = (BREAK.join(texts) + BREAK).translate(BLANKS)
        _, _, self.hashes, piece = hashed_words(data)
        first = np.searchsorted(piece, piece)
        self.at = np.flatnonzero(piece[:len(piece) - LENGTH + 1] == piece[LENGTH - 1:]) if len(piece) >= LENGTH else piece[:0]
        self.at = self.at[::every]
        self.docs = np.array(docs, dtype=np.int64)[piece[self.at]]
        self.starts = self.at - first[self.at]

    def prefixes(self) -> Iterator[tuple[int, np.ndarray]]:
        """For 1, 2 and more words, the hash of each suffix's beginning."""
        found = np.zeros(len(self.at), dtype=np.uint64)
        for depth in range(LENGTH):
            found = found * STEP + self.hashes[self.at + depth]
            yield depth, mixed(found)

    def groups(self, plan: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The group of each suffix by ``plan``, and the place that its next longer prefix has there."""
        group = np.full(len(self.at), DEEPER)
        for depth, hashes in self.prefixes():
            if depth == len(plan):
                return group, hashes
            open_ = group == DEEPER
            group[open_] = plan[depth][place(hashes[open_], len(plan[depth]))]
        return group, hashes


def place(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes % np.uint64(size)).astype(np.int64)


def map_suffixes(docs: DataFrame, emit, schema: str, every: int = 1) -> DataFrame:
    """``emit`` applied to the suffixes of ``docs`` (doc_id, text), or to some of them, in chunks of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= CHUNK:
                    yield from emit(Suffixes(ids, texts, every))
                    ids, texts, size = [], [], 0
        if texts:
            yield from emit(Suffixes(ids, texts, every))

    return docs.mapInArrow(run, schema)


def plan_groups(docs: DataFrame) -> tuple[list[np.ndarray], int]:
    """For each prefix length, the group that each hash of a prefix belongs to, and the number of groups.

    The tables have a few places for each group that the corpus needs.  How many
    suffixes a prefix begins is estimated from a thousand for each group, taken
    at even distances; that only decides how evenly the tasks are loaded.
    """
    every = max(1, GROUP // 1000)
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    places = 64 * (1 + size // (6 * GROUP))
    plan: list[np.ndarray] = []
    groups = 0
    while len(plan) < LENGTH:
        def count(s: Suffixes) -> Iterator[pa.RecordBatch]:
            group, hashes = s.groups(plan)
            counts = np.bincount(place(hashes[group == DEEPER], places), minlength=places)
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["place", "n"])

        load = np.zeros(places, dtype=np.int64)
        counted = map_suffixes(docs, count, "place long, n long", every).groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        load[counted.column("place").to_numpy()] = counted.column("n").to_numpy() * every
        heavy = load > GROUP
        small = np.where(heavy, 0, load)
        table = groups + np.cumsum(small) // GROUP
        groups = int(table[-1]) + 1
        plan.append(np.where(heavy, DEEPER if len(plan) + 1 < LENGTH else ALONE, table))
        if not heavy.any():
            break
    return plan, groups


def repeated(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Where passages start that a smaller doc_id holds as well: doc_id and the sorted word numbers ``starts``."""
    plan, groups = plan_groups(docs)

    def deal(s: Suffixes) -> Iterator[pa.RecordBatch]:
        group, _ = s.groups(plan)
        keys = next(h for depth, h in s.prefixes() if depth == LENGTH - 1)
        order = np.lexsort((keys, group))
        order = order[np.searchsorted(group[order], 0):]
        numbers, first = np.unique(group[order], return_index=True)
        for number, rows in zip(numbers.tolist(), np.split(order, first[1:])):
            yield packed(number, keys[rows], s.docs[rows], s.starts[rows])

    def subtree(table: pa.Table) -> pa.Table:
        """The deep nodes of one group, and which suffixes under them are not of the smallest document."""
        keys, docs, starts = (np.concatenate([from_planes(x.as_py()) for x in table.column(c)]) for c in ("keys", "docs", "starts"))
        order = np.lexsort((docs, keys))
        keys, docs, starts = keys[order], docs[order], starts[order]
        node = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        later = docs != np.repeat(docs[node], np.diff(node, append=len(keys)))
        docs, starts = docs[later], starts[later]
        bucket = place(mixed(docs), groups)
        order = np.argsort(bucket, kind="stable")
        numbers, first = np.unique(bucket[order], return_index=True)
        found = [packed(n, starts[:0], docs[r], starts[r]) for n, r in zip(numbers.tolist(), np.split(order, first[1:]))]
        return pa.Table.from_batches(found, schema=ARROW)

    def gather(table: pa.Table) -> pa.Table:
        docs, starts = (np.concatenate([from_planes(x.as_py()) for x in table.column(c)]) for c in ("docs", "starts"))
        order = np.lexsort((starts, docs))
        ids, first = np.unique(docs[order], return_index=True)
        lists = pa.ListArray.from_arrays(pa.array([*first, len(order)], pa.int32()), pa.array(starts[order].astype(np.int32)))
        return pa.table({"doc_id": pa.array(ids.view(np.int64)), "starts": lists})

    dealt = map_suffixes(docs, deal, PACKED).groupBy("part").applyInArrow(subtree, PACKED)
    found = dealt.groupBy("part").applyInArrow(gather, "doc_id long, starts array<int>")
    if (plan[-1] == ALONE).any():
        found = found.union(frequent_passages(docs, plan)).groupBy("doc_id").agg(
            F.array_sort(F.flatten(F.collect_list("starts"))).alias("starts"))
    return stored(spark, found, "repeated-passages")


def packed(part: int, keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int64()), *(pa.array([planes(x)], pa.binary()) for x in (keys, docs, starts))], schema=ARROW)


def frequent_passages(docs: DataFrame, plan: list[np.ndarray]) -> DataFrame:
    """The same for passages too frequent for one task, by an aggregation and a join that Spark can split."""
    def rows(s: Suffixes) -> Iterator[pa.RecordBatch]:
        group, _ = s.groups(plan)
        keys = next(h for depth, h in s.prefixes() if depth == LENGTH - 1)
        alone = group == ALONE
        yield pa.RecordBatch.from_arrays([pa.array(keys[alone].view(np.int64)), pa.array(s.docs[alone]),
                                          pa.array(s.starts[alone].astype(np.int32))], names=["key", "doc_id", "start"])

    found = map_suffixes(docs, rows, "key long, doc_id long, start int")
    least = found.groupBy("key").agg(F.min("doc_id").alias("least"))
    return (found.join(least, "key").where("doc_id > least").groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def drop_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """n_words, n_removed and the kept words of every row of ``docs``.

    Each word goes that lies in 13 consecutive words which also stand in a
    document with a smaller doc_id.  Null and empty texts have no words.  Rows
    without an id keep all their words.  Repeated rows are treated alike;
    different texts must have different ids.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    found = repeated(spark, texts.where("doc_id is not null"))
    rows = join_ids(texts, found, "doc_id", "left", F.size("starts")).select("doc_id", "text", "starts")
    schema = "doc_id long, n_words long, n_removed long, kept binary"

    def left(text: bytes, starts: pa.ListScalar) -> tuple[int, int, bytes]:
        words = text.translate(BLANKS).split()
        kept = words
        if starts.is_valid:
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            at = starts.values.to_numpy()
            np.add.at(edges, at, 1)
            np.add.at(edges, at + LENGTH, -1)
            kept = [w for w, gone in zip(words, np.cumsum(edges).tolist()) if not gone]
        return len(words), len(words) - len(kept), b" ".join(kept)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = zip(*(left(text.as_py(), starts) for text, starts in zip(part.column(1), part.column(2))))
                columns = [pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(cut, schema)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as counts and a digest."""
    return drop_passages(spark, read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
