"""Documents that share most of their word sequences (Jaccard similarity of 5-word shingles).

Comparing all pairs is out of the question, so the work is narrowed twice.

1. The shingles of a text are dealt into small parts by their hash.  Two
   similar texts agree exactly in some of these parts, so only texts that share
   the hash of a whole part can be similar.  With 56 parts a text, a pair right
   at the threshold is missed with a chance below 1e-8, and more similar pairs
   far less often still.  Texts that merely quote the same passage share parts
   too.  So of the texts under one part only those with close sketches (a bit
   for each of 256 minima of their hashes) stay together; otherwise a few
   common passages would tie most of a large corpus into one group.
2. The texts connected in this way are joined by signature trees: a node
   holds the OR of its texts' token bitmaps and their range of sizes, and pairs
   of nodes are followed downwards only while their largest possible overlap
   still allows a link.  What remains is compared exactly.

Texts with equal shingles are one node throughout, and very large groups are
cut into blocks that are joined pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import map_texts, slices, stored
from paddock.llm.groups import components, join_ids
from paddock.llm.memo import release_tables
from paddock.sources.tables import read_table

WORDS = 5
PARTS = 56  # hashes of parts that each text is filed under
PART_SIZE = 5  # shingles in a part of the largest texts of a class
BLOCK = 4000  # texts of a group that a task holds from each side, on average,
BLOCK_SHINGLES = 2_000_000  # and their shingles
BITS = 2048
FAN = 8
SKETCH_BITS = 256
SKETCH_GAP = 64  # sketches of similar texts differ in at most so many bits; more have a chance below 1e-10

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES[SPACE] = 0
PLACES = (_random.integers(1, 1 << 62, WORDS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
SKETCH_FACTORS = _random.integers(0, 1 << 31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hash of 64-bit values, each by itself."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(data: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words; of the whole text if it has fewer."""
    text = np.frombuffer(data.lower(), dtype=np.uint8)
    blank = SPACE[text]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = np.diff(np.append(starts, len(text)))
    place = np.arange(starts[0], len(text)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), STEP, dtype=np.uint64))
    words = mixed(np.add.reduceat(BYTE_VALUES[text[starts[0]:]] * powers[place], starts - starts[0]))
    runs = max(len(words) - WORDS + 1, 1)
    total = np.full(runs, min(len(words), WORDS), dtype=np.uint64)
    for i in range(min(WORDS, len(words))):
        total = total + words[i:i + runs] * PLACES[i]
    return np.unique(mixed(total))


def fingerprint(tokens: np.ndarray) -> int:
    """One number for a whole set of hashes."""
    return int(mixed(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].astype(np.int64))


def sketch(tokens: np.ndarray) -> bytes:
    """Bits of which two texts share more the more similar they are: half of them by chance, all if equal."""
    least, short = np.full(SKETCH_BITS, np.iinfo(np.uint32).max, dtype=np.uint32), tokens.astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at:at + 512, None] * SKETCH_FACTORS).min(axis=0), out=least)
    return np.packbits((mixed(least.astype(np.uint64)) & np.uint64(1)).astype(bool)).tobytes()


def close(sketches: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches ^ to).sum(axis=1, dtype=np.int64) <= SKETCH_GAP


def close_groups(sketches: np.ndarray) -> np.ndarray:
    """For every sketch the first one of its group, the groups being connected by close pairs."""
    first = np.arange(len(sketches))
    left = first.copy()
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            near = close(sketches[left], sketches[reached.pop()])
            if near.any():
                first[left[near]] = start
                reached.extend(left[near].tolist())
                left = left[~near]
    return first


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in pieces that never part the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        if held and keys[-1] == held[-1].column("key")[0].as_py():
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def close_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the texts with close sketches under each key; rows come sorted by key and node."""
    release_tables()
    for rows in whole_keys(batches):
        keys, nodes = rows["key"].to_numpy(), rows["node"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), dtype=np.uint64).reshape(len(keys), -1)
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
        keys, nodes, sketches = keys[new], nodes[new], sketches[new]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        first = np.repeat(starts, sizes)
        near = close(sketches, sketches[first])
        mixed_keys = (sizes > 2) & ~np.logical_and.reduceat(near, starts)
        first = np.where(near, first, np.arange(len(keys)))
        for start, size in zip(starts[mixed_keys].tolist(), sizes[mixed_keys].tolist()):
            first[start:start + size] = start + close_groups(sketches[start:start + size])
        links = np.unique(np.stack([nodes[first], nodes], axis=1)[first != np.arange(len(keys))], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


@cache
def size_classes() -> np.ndarray:
    """Smallest size of each class; a class is wider than the sizes of similar texts can differ."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * 1.6)))
    return np.array(bounds)


def part_keys(tokens: np.ndarray) -> np.ndarray:
    """Hashes of the parts that the text is filed under: those of its size class, and of smaller ones it can reach."""
    bounds, size = size_classes(), len(tokens)
    own = int(np.searchsorted(bounds, size, side="right")) - 1
    keys = []
    for c in range(own, -1, -1):
        largest = int(bounds[c + 1]) - 1
        if 4 * size > 5 * largest and c < own:
            break
        count = largest // PART_SIZE + 1
        for deal in range(-(-PARTS // count)):
            salt = mixed(np.array([(c << 20) + deal + 1], dtype=np.uint64))
            part = mixed(tokens ^ salt) % np.uint64(count)
            taken = part < PARTS - deal * count if PARTS < (deal + 1) * count else slice(None)
            part, own_tokens = part[taken], tokens[taken]
            order = np.argsort(part)
            part = part[order]
            first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else []
            if len(first):
                sums = np.add.reduceat(mixed(own_tokens[order] + salt), first)
                keys.append(mixed(sums ^ (part[first] + salt)))
    return np.unique(np.concatenate(keys)) if keys else np.empty(0, dtype=np.uint64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


class SignatureTree:
    """Texts as leaves, ordered so that similar ones are neighbours, under nodes of ``FAN`` children."""

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), BITS // 8), dtype=np.uint8)
        for row, tokens in zip(bits, sets):
            on = np.zeros(BITS, dtype=bool)
            on[tokens % np.uint64(BITS)] = True
            row[:] = np.packbits(on)
        maps = bits.view(np.uint64)
        sizes = np.array([len(s) for s in sets])
        # Shingles that share a bit overlap unseen: a text can hold so many more of them than it has bits.
        self.levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1).astype(int))]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(maps), FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether texts under nodes ``a`` and ``b`` can overlap enough to be linked."""
        maps, low, high, hidden = self.levels[level]
        out = np.zeros(len(a), dtype=bool)
        for at in range(0, len(a), 20_000):
            x, y = a[at:at + 20_000], b[at:at + 20_000]
            overlap = np.bitwise_count(maps[x] & maps[y]).sum(axis=1) + np.minimum(hidden[x], hidden[y])
            overlap = np.minimum(overlap, np.minimum(high[x], high[y]))
            out[at:at + 20_000] = ((100 + percent) * overlap >= percent * (low[x] + low[y])) \
                & (100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
        return out


def linked(sets: list[np.ndarray], percent: int = 80) -> np.ndarray:
    """For every set a representative of its group, the groups being connected by similar pairs."""
    order = sorted(range(len(sets)), key=lambda i: (sets[i][:4].tolist(), len(sets[i])))
    sets = [sets[i] for i in order]
    root = np.arange(len(sets))

    def join(i: int, j: int) -> None:
        if root[i] != root[j] and similar(sets[i], sets[j], percent):
            root[root == root[j]] = root[i]

    for i in range(1, len(sets)):  # copies with few changes mostly lie side by side
        join(i - 1, i)
    for i in range(1, len(sets)):
        join(0, i)
    tree = SignatureTree(sets)

    def follow(level: int, a: np.ndarray, b: np.ndarray) -> None:
        for at in range(0, len(a), 4096):
            x, y = a[at:at + 4096], b[at:at + 4096]
            if level:  # nothing is left to join where all texts of both nodes are in one group
                span = np.arange(0, len(sets), FAN ** level)
                low, high = np.minimum.reduceat(root, span), np.maximum.reduceat(root, span)
                open_ = (low[x] != high[y]) | (high[x] != low[y])
            else:
                open_ = root[x] != root[y]
            x, y = x[open_], y[open_]
            fits = tree.possible(level, x, y, percent)
            x, y = x[fits], y[fits]
            if not level:
                for i, j in zip(x.tolist(), y.tolist()):
                    join(i, j)
                continue
            below = len(tree.levels[level - 1][0])
            i = (x[:, None, None] * FAN + np.arange(FAN)[None, :, None] + np.zeros((1, 1, FAN), int)).ravel()
            j = (y[:, None, None] * FAN + np.arange(FAN)[None, None, :] + np.zeros((1, FAN, 1), int)).ravel()
            inside = (i < below) & (j < below) & ((i < j) | ((i == j) & (level > 1)))
            follow(level - 1, i[inside], j[inside])

    if len(sets) > 1:
        follow(len(tree.levels) - 1, np.array([0]), np.array([0]))
    out = np.empty(len(sets), dtype=int)
    out[order] = np.array(order)[root]
    return out


def grouped_rows(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """What ``group_similar`` returns, with two columns that tell rows apart that share an id.

    They are text_hash, and group, a number that just the rows of one group of
    linked texts have in common (null for rows without words).
    """
    def summary():
        release_tables()

        def of(data: bytes) -> tuple:
            tokens = shingles(data)
            return len(tokens), fingerprint(tokens), sketch(tokens)

        return of

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sized = stored(spark, map_texts(hashed, ["doc_id", "text_hash"], "text", summary, "n_shingles long, node long, sketch binary"),
                   "shingle-sets")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.length("text") > 0)

    def file_parts(batches):
        release_tables()
        seen: set[int] = set()  # copies within a task are filed once
        for batch in batches:
            for part in slices(batch):
                keys, nodes = [], []
                for text in part.column(0):
                    tokens = shingles(text.as_py())
                    node = fingerprint(tokens)
                    if len(tokens) and node not in seen:
                        seen.add(node)
                        keys.append(part_keys(tokens))
                        nodes.append(np.full(len(keys[-1]), node))
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))],
                                                     names=["key", "node"])

    filed = stored(spark, texts.select("text").mapInArrow(file_parts, "key long, node long"), "text-parts")
    keys = stored(spark, filed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("b"))
                  .where("a <> b").select("key"), "shared-keys")
    # Parts of one text alone, by far the most, are gone before anything is joined.
    shared = stored(spark, join_ids(filed, keys, "key", "inner"), "shared-parts")
    sketches = sized.where("n_shingles > 0").groupBy("node").agg(F.min("sketch").alias("sketch"))
    near = components(spark, shared.join(sketches, "node").select("key", "node", "sketch").repartition("key")
                      .sortWithinPartitions("key", "node").mapInArrow(close_links, "a long, b long"))

    copies = sized.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    near = near.join(copies.where("doc_id is not null"), "node")
    groups = near.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = stored(spark, near.drop("size").join(groups, "root").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "near-groups")

    def sets(batches):
        release_tables()
        for batch in batches:
            for part in slices(batch):
                tokens = [shingles(t.as_py()) for t in part.column(0)]
                # Rows may share an id though their texts differ; each set goes with its own node.
                own = pa.array([fingerprint(t) == node for t, node in zip(tokens, part.column(1).to_pylist())], pa.bool_())
                columns = [part.column(i) for i in range(1, part.num_columns)]
                held = pa.RecordBatch.from_arrays([*columns, pa.array([t.tobytes() for t in tokens], pa.binary())],
                                                  names=["node", "root", "block", "blocks", "tokens"])
                yield held.filter(own)

    held = (join_ids(texts, members, "doc_id", "inner").select("text", "node", "root", "block", "blocks")
            .mapInArrow(sets, "node long, root long, block int, blocks int, tokens binary"))
    tiles = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "tokens")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        release_tables()
        rows = rows.drop_duplicates("node")
        found = linked([np.frombuffer(t, dtype=np.uint64) for t in rows["tokens"]], percent)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes, "b": nodes[found]})

    links = stored(spark, tiles.groupBy("root", "i", "j").applyInPandas(link, "a long, b long").where("a <> b"), "similar-links")
    joined = components(spark, links)
    named = joined.join(copies, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    names = (copies.join(joined.join(named, "root").select("node", "root", "component_id"), "node", "left")
             .select("node", F.coalesce("root", "node").alias("group"), F.coalesce("component_id", "doc_id").alias("component_id")))
    return sized.join(names, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash", "group")


def group_similar(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to, for every row of ``docs``.

    Two texts link when their sets of 5-word shingles (A-Z lower-cased) have a
    Jaccard similarity of ``percent`` or more.  Null texts and texts without
    words have no shingles and stand alone.  A row without an id belongs to the
    group of a row with equal shingles; without such a row its group is null.
    """
    return grouped_rows(spark, docs, percent).select("doc_id", "n_shingles", "component_id")


def drop_similar(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that of the smallest id.

    Rows are judged by id and text, so different texts that share an id don't
    share their fate.  Of rows with equal id and text one stays; rows without
    an id all stay.
    """
    found = stored(spark, grouped_rows(spark, docs).where("doc_id is not null"), "document-groups")
    first = found.where("n_shingles > 0 and component_id = doc_id")
    several = first.groupBy("group").agg(F.min("text_hash").alias("kept"), F.max("text_hash").alias("last")).where("kept <> last")
    dropped = found.where("component_id <> doc_id").select("doc_id", "text_hash").union(
        first.join(several, "group").where("text_hash <> kept").select("doc_id", "text_hash")).distinct()
    repeated = found.groupBy("doc_id", "text_hash").count().where("count > 1").select("doc_id", "text_hash")

    name = "text_hash"
    while name in docs.columns:
        name += "_"
    key = ["doc_id", name]
    left = join_ids(docs.withColumn(name, F.xxhash64("text")), stored(spark, dropped.toDF(*key), "similar-documents"), key, "left_anti")
    repeated = stored(spark, repeated.toDF(*key), "repeated-documents")
    once = join_ids(left, repeated, key, "left_anti")
    return once.union(join_ids(left, repeated, key, "left_semi").dropDuplicates(key)).select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, of which training needs one each."""
    return group_similar(spark, read_table(spark, root, "documents"))
