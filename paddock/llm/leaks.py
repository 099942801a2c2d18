"""Benchmark items that leaked into texts, found with a budget of edits.

An item with at most k edits, cut into k + 1 pieces, has at least one piece
left untouched.  So one pass finds all exact pieces, and only where one is
found is the edit distance computed, a whole column of it at a time in the
bits of an integer.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import slices
from paddock.llm.memo import worker_tables
from paddock.sources.tables import read_table

BYTES_PER_EDIT = 20
BLOCK_BYTES = 8 << 20  # text of items that a task looks for at a time


def nearest_end(item: bytes, text: bytes) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``text``, and where the first such part ends."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[int, int] = {}
    for i, byte in enumerate(item):
        places[byte] = places.get(byte, 0) | 1 << i
    up, down, edits = full, 0, size  # where the column rises and falls by one
    best = (size, 0)
    for end, byte in enumerate(text, 1):
        same = places.get(byte, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = full & (fall | ~(level | rise)), rise & level & full
        best = min(best, (edits, end))
    return best


WORD_BYTE = re.compile(rb"[0-9a-z\x80-\xff]{2}")  # two bytes of one word, in lower case


class LeakFinder:
    """Finds the given items (numbered texts) with one edit allowed per ``BYTES_PER_EDIT`` bytes."""

    def __init__(self, items: Iterable[str]):
        import ahocorasick

        self.items = [i.encode().lower() for i in items]
        pieces: dict[bytes, list[tuple[int, int]]] = {}
        for number, item in enumerate(self.items):
            count = len(item) // BYTES_PER_EDIT + 1
            cuts = [len(item) * i // count for i in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    pieces.setdefault(item[a:b], []).append((number, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece.decode("latin-1"), places)
        if pieces:
            self.pieces.make_automaton()

    def find(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Number, edits, start and end (in bytes) of every item found; case of A-Z does not matter."""
        if not len(self.pieces):
            return
        data = data.lower()
        tried: set[tuple[int, int]] = set()
        last_found: dict[int, tuple[int, int]] = {}  # per item, the stretch of beginnings that its last match settles
        for last, places in self.pieces.iter(data.decode("latin-1")):
            for number, offset in places:
                item = self.items[number]
                budget = len(item) // BYTES_PER_EDIT
                start = last + 1 - offset
                low, high = last_found.get(number, (0, 0))
                if low <= start < high or (number, start) in tried:
                    continue
                tried.add((number, start))
                low, high = max(0, start - budget), max(0, start + len(item) + 2 * budget)
                edits, end = nearest_end(item, data[low:high])
                if edits > budget:
                    continue
                _, back = nearest_end(item[::-1], data[max(0, low - budget):low + end][::-1])
                found, end = low + end - back, low + end
                if budget or stands_alone(data, found, end):
                    yield number, edits, found, end
                    last_found[number] = (found - budget, end)


def stands_alone(data: bytes, start: int, end: int) -> bool:
    """Whether no word reaches across ``start`` or ``end``."""
    return not (WORD_BYTE.match(data[start - 1:start + 1]) if start else None) and not WORD_BYTE.match(data[end - 1:end + 1])


def item_blocks(items: DataFrame) -> Iterator[tuple[list, tuple[str, ...]]]:
    """Ids and texts of the items, null and empty ones aside, in blocks of bounded size."""
    items = items.where(F.length("text") > 0).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [r["item_id"] for r in rows], tuple(r["text"] for r in rows)


def find_leaks(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every place where an item of ``items`` (item_id, text) stands in a text of ``docs``.

    Returns doc_id, item_id, edits, start and end (bytes of the UTF-8 text).
    One edit is allowed per 20 bytes of an item; shorter items must stand there
    unchanged and as whole words, so ``the`` isn't found in ``other``.  Null and empty texts and
    items match nothing; repeated documents are each reported.
    """
    schema = docs.select("doc_id").schema
    for field in (items.select("item_id").schema[0], *spark.createDataFrame([], "edits int, start long, end long").schema):
        schema = schema.add(field)
    found = spark.createDataFrame([], schema)
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    for ids, texts in item_blocks(items):
        def run(batches, ids=ids, texts=texts):
            from pyspark.sql.pandas.types import to_arrow_schema

            f = worker_tables(LeakFinder, texts)
            for batch in batches:
                for part in slices(batch):
                    rows = [(doc, ids[number], edits, start, end)
                            for doc, text in zip(part.column(0).to_pylist(), part.column(1))
                            for number, edits, start, end in f.find(text.as_py())]
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema))

        found = found.union(source.mapInArrow(run, schema))
    return found


def _free_of(items: tuple[str, ...]):
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        f = worker_tables(LeakFinder, items)
        return texts.map(lambda t: next(f.find((t or "").encode()), None) is None).astype(bool)

    return clean


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose text no item of ``items`` stands, with their columns as they were."""
    for _, texts in item_blocks(items):
        docs = docs.where(_free_of(texts)("text"))
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, which would spoil an evaluation on that benchmark."""
    return find_leaks(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
