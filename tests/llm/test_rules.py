import re
from collections import Counter

import numpy as np

from paddock.llm.rules import good_probability, judge, keep_good, measure, repeated_words

GOOD = " ".join(f"plain{i} words{i * 7} follow" for i in range(40))


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_measures_equal_a_plain_count(spark, small):
    texts = [r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    texts += ["", " \n\n \n", "a a a a", "a b c a b c a", "é ß x y\x1cz", "l\nl\n l\nl\r\nl\r", "x " * 5000]
    for text in texts:
        assert measure(text.encode())[:5] == brute_force(text), text[:60]
    assert repeated_words([b"a"] * 4) == 4 and repeated_words([b"a", b"b"]) == 0


def test_posterior_recovers_hidden_quality_and_weighs_rules_by_accuracy():
    rng = np.random.default_rng(3)
    good = rng.random(20_000) < 0.8
    accuracy = [0.95, 0.9, 0.85, 0.55]
    ballots = np.stack([np.where(rng.random(good.size) < a, good, ~good) for a in accuracy], axis=1).astype(int)
    ballots[rng.random(ballots.shape) < 0.3] = -1
    patterns, which, counts = np.unique(ballots, axis=0, return_inverse=True, return_counts=True)
    posterior = good_probability(patterns, counts.astype(float))
    assert ((posterior[which.ravel()] >= 0.5) == good).mean() > 0.93
    by = {tuple(p): q for p, q in zip(patterns, posterior)}
    assert by[1, -1, -1, 0] > 0.5 > by[0, -1, -1, 1]


def test_a_long_text_may_repeat_a_few_lines(spark):
    def lines(name, n):
        return [f"{name}{i} plain{i * 3} words{i * 7} follow" for i in range(n)]

    long = "\n".join(lines("long", 110) + lines("long", 3))
    listing = "\n".join(lines("list", 10) + lines("list", 6))
    boilerplate = [(i, "\n".join(lines(f"b{i}x", 4) * 5)) for i in range(10, 40)]
    docs = spark.createDataFrame([(1, long), (2, listing), *boilerplate, *((i, f"{GOOD} {i}") for i in range(40, 240))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in judge(spark, docs).where("doc_id < 10").collect()} == {1: True, 2: False}


def test_verdicts_on_odd_rows(spark):
    junk = " ".join(f"WORD{i}!! ***" for i in range(90))
    rows = [(1, GOOD, 1.0), (1, GOOD, 1.0), (None, GOOD, None), (2, None, 1.0), (3, "", 1.0), (4, junk, 1.0), (5, "one two " * 60, 1.0)]
    rows += [(i, GOOD + str(i), 0.0) for i in range(10, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    found = Counter((r.doc_id, r.base_failed, r.kept) for r in judge(spark, docs).collect() if (r.doc_id or 0) < 10)
    assert found == Counter({(1, False, True): 2, (None, False, True): 1, (2, True, False): 1, (3, True, False): 1,
                             (4, False, False): 1, (5, True, False): 1})
    kept = keep_good(spark, docs)
    assert kept.schema == docs.schema and kept.count() == 33
    assert judge(spark, docs.limit(0)).collect() == []
