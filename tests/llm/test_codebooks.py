import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

from paddock.llm import codebooks
from paddock.llm.codebooks import vector_codes


def brute_force(rows):
    """Codes, errors and codebooks by plain loops over all vectors."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    part = lambda v, p: v[p * width:(p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes, books = defaultdict(str), []
    errors = Counter()
    for p in range(8):
        book = [part(v, p) for _, v, _ in kept[:16]]
        pick = lambda v: min(range(len(book)), key=lambda e: (distance(book[e], part(v, p)), e))
        for _ in range(6):
            groups = defaultdict(list)
            for _, v, _ in kept:
                groups[pick(v)].append(part(v, p))
            for e, members in groups.items():
                book[e] = [sum(c) // len(members) for c in zip(*members)]
        for i, v, _ in kept:
            codes[i] += f"{pick(v):02x}"
            errors[i] += distance(book[pick(v)], part(v, p))
        books += [str(x) for entry in book for x in entry]
    labels = Counter()
    for i, _, label in kept:
        labels[label] += errors[i]
    digest = sha256(",".join(books).encode()).hexdigest()
    return {(i, codes[i], errors[i], labels[label], digest) for i, _, label in kept}


def made_up(count, seed):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(rng.choice((-0.5, 0.5)), 0.2) for _ in range(16)], rng.choice((0, 1, None))) for i in range(count)]
    return [(i, [float(x) for x in v], label) for i, v, label in rows]


def written(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_codes_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(codebooks, "BLOCK", 7)
    monkeypatch.setattr(codebooks, "OWNER", 50)
    rows = made_up(300, 1)
    rows += [(1000 + i, rows[3][1], 7) for i in range(80)]
    rows += [(2000, None, 1), (2001, [1.0] * 15 + [None], 1), (2002, [math.nan] * 16, 1), (2003, [math.inf] * 16, None), (2004, [], 0)]
    assert {tuple(r) for r in vector_codes(spark, written(spark, tmp_path, rows)).collect()} == brute_force(rows)


def test_fewer_vectors_than_entries_and_none(spark, tmp_path):
    rows = made_up(5, 2)
    assert {tuple(r) for r in vector_codes(spark, written(spark, tmp_path / "few", rows)).collect()} == brute_force(rows)
    assert vector_codes(spark, written(spark, tmp_path / "none", [(1, None, 1)])).collect() == []
