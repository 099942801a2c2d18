import random
import re
from collections import Counter

from paddock.llm import passages
from paddock.llm.passages import drop_passages


def brute_force(rows):
    """Counts and kept words by comparing every 13 words with a table of all that smaller ids hold."""
    split = {(i, t): re.findall("[^ \t-\r]+", t or "") for i, t in rows}
    first = {}
    for (i, _), words in split.items():
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            if i is not None:
                first[window] = min(i, first.get(window, i))
    out = Counter()
    for i, t in rows:
        words = split[i, t]
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        out[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return out


def made_up(seed):
    rng = random.Random(seed)
    prose = lambda n: [rng.choice(["a", "b", "The", "the", "é", "x y"]) if rng.random() < 0.5 else f"w{rng.randrange(500)}" for _ in range(n)]
    shared = [prose(n) for n in (12, 13, 14, 40, 90)]
    texts = [prose(rng.randint(0, 40)) + rng.choice(shared) + prose(rng.randint(0, 40)) for _ in range(120)]
    texts += [["la"] * 30, ["la"] * 13, ["la"] * 12, shared[3] + shared[4], prose(2000)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], rows[1], (900, None), (901, ""), (None, rows[2][1]), (902, rows[3][1])]


def test_kept_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK", 5000)
    for group, seed in ((2_000_000, 1), (150, 2), (20, 3)):  # the smallest leaves passages that fill a group alone
        monkeypatch.setattr(passages, "GROUP", group)
        rows = made_up(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = Counter((r[0], r[1], r[2], bytes(r[3]).decode()) for r in drop_passages(spark, docs).collect())
        assert found == brute_force(rows)
    assert drop_passages(spark, docs.limit(0)).collect() == []
