from collections import Counter, defaultdict
from zlib import crc32

from paddock.llm.sharding import shard_by_bytes


def place(spark, rows, shards=4, schema="doc_id long, text string", **options):
    return [r.asDict() for r in shard_by_bytes(spark, spark.createDataFrame(rows, schema), shards, **options).collect()]


def check(rows, placed, shards):
    assert Counter((r[0], len((r[1] or "").encode()) + 8, crc32((r[1] or "").encode())) for r in rows) == Counter(
        (p["doc_id"], p["size"], p["text_crc32"]) for p in placed)
    slots, sizes = defaultdict(list), Counter()
    for p in placed:
        slots[p["shard"]].append(p["slot"])
        sizes[p["shard"]] += p["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards))
    largest = max(p["size"] for p in placed)
    fair = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - fair) <= largest for s in range(shards))


def test_shards_are_even_though_one_text_holds_a_third_of_the_rows(spark):
    rows = [(i, "the same text again" if i % 3 == 0 else f"text {i} " * (i % 50)) for i in range(3000)]
    check(rows, place(spark, rows), 4)


def test_overfull_ranges_are_subdivided_when_there_are_many_small_ranges(spark):
    rows = [(i, "copy" * 9 if i % 2 else f"{i}é") for i in range(2000)]
    check(rows, place(spark, rows, 3, range_bytes=500, samples=4), 3)


def test_nulls_repeats_and_other_columns(spark):
    rows = [(None, "a", 1), (None, None, 2), (5, "", 3), (5, "", 4), (6, "x" * 5000, 5), (7, "ß", 6)]
    placed = place(spark, rows, 2, "doc_id long, text string, size long")
    assert len(placed) == 6 and sum(p["size"] for p in placed) == 5000 + 3 + 48


def test_empty_table(spark):
    assert place(spark, []) == []
