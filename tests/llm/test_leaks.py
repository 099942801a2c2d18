import random

from paddock.llm.leaks import LeakFinder, drop_leaked, find_leaks, nearest_end


def table_distance(item, text):
    """The textbook table of edit distances, with a free start and end in the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        left = row[:]
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(left[j - 1] + (a != b), left[j] + 1, row[-1] + 1))
    return min((d, j) for j, d in enumerate(row))


def test_distance_equals_the_table():
    rng = random.Random(4)
    for _ in range(1500):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 12)))
        text = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 20)))
        assert nearest_end(item, text) == table_distance(item, text)


def edited(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + rng.randint(0, 1)] = rng.choice(["", "q", " ", "é"[:1]])[:1]
    return "".join(out)


def test_every_copy_within_the_budget_is_found():
    rng = random.Random(5)
    items = ["".join(rng.choice("etaoin shrdlu") for _ in range(n)) for n in (60, 100, 240, 390)]
    finder = LeakFinder(items)
    for _ in range(300):
        number = rng.randrange(4)
        copy = edited(rng, items[number], len(items[number]) // 20 // 2).upper()
        before = "".join(rng.choice("etaoin shrdlu") for _ in range(rng.randint(0, 300)))
        hits = list(finder.find((before + copy + before).encode()))
        assert [h[0] for h in hits] == [number]
        assert abs(hits[0][2] - len(before)) <= 20 and abs(hits[0][3] - len(before + copy)) <= 20
    assert list(finder.find(b"etaoin shrdlu " * 500)) == []
    assert [h[0] for h in finder.find((items[1] * 3).encode())] == [1, 1, 1]


def test_odd_rows(spark):
    item = "the quick brown fox jumps over the lazy dog and then sleeps for an hour"
    rows = [(1, f"Say: {item}!", 0), (1, f"Say: {item}!", 0), (2, None, 0), (3, "", 0), (None, item.replace("lazy", "lzy"), 0), (5, "clean", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    found = sorted((r.doc_id or 0, r.item_id, r.edits, r.start, r.end) for r in find_leaks(spark, docs, items).collect())
    assert found == [(0, 7, 1, 0, 70), (1, 7, 0, 5, 76), (1, 7, 0, 5, 76)]
    assert sorted(r.doc_id for r in drop_leaked(docs, items).collect()) == [2, 3, 5]
    assert find_leaks(spark, docs, items.limit(0)).collect() == find_leaks(spark, docs.limit(0), items).collect() == []
    assert drop_leaked(docs, items.limit(0)).count() == 6


def test_items_that_repeat_a_phrase_are_found_wherever_they_stand():
    rng = random.Random(8)
    phrase = "".join(rng.choice("etaoin shrdlu") for _ in range(25))
    items = [phrase * 2 + "".join(rng.choice("etaoin shrdlu") for _ in range(n)) + phrase + "end of it" for n in (10, 60, 150)]
    finder = LeakFinder(items)
    for _ in range(1500):
        number = rng.randrange(3)
        budget = len(items[number]) // 20
        text = phrase[rng.randint(0, 20):] * rng.randint(0, 3) + edited(rng, items[number], rng.randint(0, 2 * budget)) + phrase
        data = text.encode().lower()
        expected = {i for i, item in enumerate(items) if nearest_end(item.encode(), data)[0] <= len(item) // 20}
        assert {n for n, *_ in finder.find(data)} == expected


def test_short_items_match_whole_words_only():
    finder = LeakFinder(["the", "Paris"])
    assert [n for n, *_ in finder.find("other weather, comparison; Parisé".encode())] == []
    assert [n for n, *_ in finder.find("The end of (paris)".encode())] == [0, 1]
