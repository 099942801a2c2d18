import random
from collections import Counter
from hashlib import sha256

import numpy as np

from paddock.llm.repeats import LENGTH, cut_repeats, document_repeats, least


def brute_force(texts):
    count = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if count[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\x01" * LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), spans, kept))
    return out


def test_documents_equal_brute_force(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    expected = {(r.doc_id, n, removed, spans, sha256(kept).hexdigest())
                for r, (n, removed, spans, kept) in zip(rows, brute_force([(r.text or "").encode() for r in rows]))}
    assert {tuple(r) for r in document_repeats(spark, small).collect()} == expected


def test_edges_periods_and_odd_rows(spark, monkeypatch):
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choice("abcdefghij é") for _ in range(n))
    shared = [noise(n) for n in (199, 200, 201, 230, 420, 900)]
    texts = [noise(rng.randint(0, 300)) + rng.choice(shared)[rng.randint(0, 40):] + noise(rng.randint(0, 300)) for _ in range(150)]
    texts += ["a" * 199, "b" * 200, "c" * 201, "xyz" * 300, noise(150), "", None, noise(700), shared[3] + shared[4], "d" * 150 + "e" * 150]
    texts += [texts[0], texts[0]]
    expected = Counter((i % 100, *row) for i, row in enumerate(brute_force([(t or "").encode() for t in texts])))
    docs = spark.createDataFrame([(i % 100, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in cut_repeats(spark, docs).collect()) == expected
    assert cut_repeats(spark, docs.limit(0)).collect() == []


def test_least_of_neighbours():
    values = np.random.default_rng(1).integers(0, 99, 50, dtype=np.uint64)
    for width in (1, 3, 50):
        assert least(values, width).tolist() == [values[i:i + width].min() for i in range(51 - width)]
