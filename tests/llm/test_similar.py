import random
import re

import numpy as np
import pyarrow as pa

from paddock.llm.groups import components
from paddock.llm.similar import (close_links, document_groups, drop_similar, group_similar, linked, part_keys, shingles,
                                 sketch)


def word_sets(texts):
    out = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    return out


def brute_force(ids, texts):
    """All pairs, with the groups that their links connect."""
    sets, group = word_sets(texts), list(range(len(texts)))
    holders = {}
    for i, s in enumerate(sets):
        for t in s:
            holders.setdefault(t, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for t in s for j in holders[t] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 80 * (len(s) + len(sets[j]) - both) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for i, g in zip(ids, group):
        least[g] = min(i, least.get(g, i))
    return {(i, len(s), least[g]) for i, s, g in zip(ids, sets, group)}


def test_groups_equal_brute_force(spark, medium):
    rows = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()
    assert {tuple(r) for r in document_groups(spark, medium).collect()} == brute_force(*zip(*rows))


def variants(rng, n):
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    while len(texts) < n:
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 7, 12, 30, 80, 300]))
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 35)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[rng.randint(0, 1 + len(words) // 20):]))
    return texts


def test_links_near_the_threshold_are_all_found(spark, monkeypatch):
    texts = variants(random.Random(8), 1500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = brute_force(range(len(texts)), texts)
    assert {tuple(r) for r in group_similar(spark, docs).collect()} == expected
    monkeypatch.setattr("paddock.llm.similar.BLOCK", 4)  # large groups are cut into blocks
    assert {tuple(r) for r in group_similar(spark, docs).collect()} == expected


def test_tree_join_equals_comparing_all_pairs():
    rng = random.Random(9)
    for _ in range(20):
        texts = [t for t in variants(rng, 90) if t]
        found = linked([shingles(t.encode()) for t in texts])
        expected = brute_force(range(len(texts)), texts)
        least = {g: int(np.flatnonzero(found == g).min()) for g in set(found.tolist())}
        assert {(i, least[g]) for i, g in enumerate(found.tolist())} == {(i, c) for i, _, c in expected}


def test_texts_that_only_quote_the_same_passage_are_not_compared(spark, monkeypatch, tmp_path):
    passage = " ".join(f"quoted{i}" for i in range(25))
    texts = [passage + "".join(f" own{n}of{i}" for i in range(40)) for n in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string")
    monkeypatch.setattr("paddock.llm.frames.work_path", lambda _, name: f"{tmp_path}/{name}")
    monkeypatch.setattr("paddock.llm.groups.stored", lambda _, df, name: df.localCheckpoint())
    found = group_similar(spark, docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 400 for i in range(401)}
    assert spark.read.parquet(f"{tmp_path}/shared-parts").select("node").distinct().count() > 300
    assert spark.read.parquet(f"{tmp_path}/near-groups").count() == 2


def test_close_texts_under_a_key_are_linked_across_batches():
    rng = np.random.default_rng(5)
    families = [rng.integers(1, 1 << 63, 100, dtype=np.uint64) for _ in range(3)]
    sets = [np.concatenate([f[i:], rng.integers(1, 1 << 63, i, dtype=np.uint64)]) for f in families for i in range(10)]
    order = rng.permutation(30)  # the families lie mixed under key 1; key 2 holds two texts that differ
    rows = [(1, node, sketch(sets[i])) for node, i in enumerate(order)] + [(2, 50, sketch(families[0])), (2, 51, sketch(families[1]))]
    expected = {node: min(m for m, j in enumerate(order) if j // 10 == i // 10) for node, i in enumerate(order)}
    for size in (1, 7, 32):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at:at + size])], names=["key", "node", "sketch"])
                   for at in range(0, len(rows), size)]
        links = {b: a for batch in close_links(iter(batches)) for a, b in zip(*batch.to_pydict().values())}
        assert links == {node: first for node, first in expected.items() if node != first}


def test_shingles_and_parts():
    assert len(shingles(b"")) == len(shingles(b" \n\t ")) == 0
    assert shingles(b"A b").tolist() == shingles(b"  a\n\tB ").tolist() != shingles(b"ab").tolist()
    assert len(shingles(b"a b c d e f a b c d e")) == 6
    for n in (1, 4, 50, 5000):
        assert 1 <= len(part_keys(np.unique(np.random.default_rng(n).integers(1, 1 << 63, n, dtype=np.uint64)))) <= 120


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(7, 7)]
    found = {tuple(r) for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 200)}


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text, 1), (3, text.upper(), 1), (3, text, 1), (None, text + " more", 1), (None, text, 1), (7, None, 1), (8, "", 1), (9, "", 1), (10, "one", 1), (11, "One ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in group_similar(spark, docs).collect())
    assert found == [(0, 56, 3), (0, 57, 0), (3, 56, 3), (3, 56, 3), (5, 56, 3), (7, 0, 7), (8, 0, 8), (9, 0, 9), (10, 1, 10), (11, 1, 10)]
    assert sorted(r.doc_id or 0 for r in drop_similar(spark, docs).collect()) == [0, 0, 3, 7, 8, 9, 10]
    assert group_similar(spark, docs.limit(0)).collect() == []


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    one, two, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two", "other"))
    rows = [(1, one), (5, one), (5, two), (7, other), (7, other), (7, other + " more"), (8, ""), (9, None), (1, two + " end")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, text_hash int")
    left = drop_similar(spark, docs)
    assert left.columns == docs.columns
    found = sorted((r.doc_id, (r.text or "").split(" ")[0]) for r in left.collect())
    assert found == [(1, "one0"), (1, "two0"), (7, "other0"), (8, ""), (9, "")]
