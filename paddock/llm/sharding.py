"""Shards of nearly equal bytes by sampled splitters.

Rows are ordered by a key, the hash of their text, so equal texts lie side by
side.  A sample, drawn in proportion to size, gives the quantiles that cut the
key space into ranges; a range that turns out overfull (one text may hold a
third of all rows) is subdivided by document.  Exact totals of the ranges then
give every row its place on the line of all bytes, which is cut into equal
shards.  No task ever holds more than one range of narrow rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.frames import stored
from paddock.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8  # what a row takes besides its text


def size_in_bytes(text: str = "text") -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _splitters(sized: DataFrame, total: int, ranges: int, samples: int) -> list[int]:
    """Quantiles of the keys, each row drawn with a chance in proportion to its size."""
    drawn = sized.where(F.rand(17) * total < F.col("size") * (ranges * samples))
    cuts = [i / ranges for i in range(1, ranges)]
    found = drawn.agg(F.percentile_approx("key", cuts, 20 * ranges).alias("cuts")).first()
    return sorted(set(found["cuts"] or []))


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _range_of(key: str, splitters: list[int]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    n = len(splitters)
    if not n:
        return F.lit(0)
    bounds = _longs(splitters)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= n) & (F.get(bounds, at + step - 1) <= F.col(key)), at + step).otherwise(at))


def shard_by_bytes(spark: SparkSession, docs: DataFrame, shards: int = SHARDS,
                   range_bytes: int = 4 << 30, samples: int = 64) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in one of ``shards`` shards of nearly equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard
    and slot, the row's gapless position in its shard.  The shards' sizes
    differ by about one document.  Null texts count as empty with a null
    checksum of empty text, null and repeated ids are placed like any other
    row, an empty table gives no rows, and other columns are ignored.

    ``range_bytes`` bounds the text whose (narrow) rows one task sorts, and
    ``samples`` is the number of sampled keys per range.
    """
    sized = stored(spark, docs.select(
        "doc_id", size_in_bytes().alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"),
        F.xxhash64("text").alias("key")), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 1
    ranges = max(4 * shards, math.ceil(total / range_bytes))
    fair = math.ceil(total / ranges)
    ranged = sized.withColumn("range", _range_of("key", _splitters(sized, total, ranges, samples)))

    # A range of over twice its fair share is cut by document into pieces.  There is one count per range.
    pieces = [1] * ranges
    for row in ranged.groupBy("range").agg(F.sum("size").alias("bytes")).collect():
        pieces[row["range"]] = math.ceil(row["bytes"] / (2 * fair))
    cut = stored(spark, ranged.withColumn(
        "piece", F.pmod(F.xxhash64("doc_id"), F.get(_longs(pieces), F.col("range")))), "shard-ranges")
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("range", "piece",
                       F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))

    inside = Window.partitionBy("range", "piece").orderBy("key", "doc_id")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(upto) - F.col("size") / 2
    placed = stored(spark, cut.join(F.broadcast(offsets), ["range", "piece"]).select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside)).alias("position")), "shard-places")
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes, to be written and trained on in parallel."""
    placed = shard_by_bytes(spark, read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
