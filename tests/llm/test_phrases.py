import random
import re
from collections import Counter

from paddock.llm import phrases
from paddock.llm.phrases import collocations


def brute_force(docs, top):
    """Counts of all phrases by plain loops, then scores, parts and ranks."""
    counts, words = Counter(), Counter()
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in (1, 2, 3):
                counts.update((lang, tuple(found[i:i + n])) for i in range(len(found) - n + 1))
    kept = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < 10:
            continue
        inside = len(phrase) == 2 and any(
            100 * b >= 50 * a and b >= 10 and phrase in (longer[:2], longer[1:])
            for (other, longer), b in counts.items() if other == lang and len(longer) == 3)
        if not inside:
            cuts = [(1000000 * a * a // (l * r), k, l, r) for k in range(1, len(phrase))
                    for l, r in [(counts[lang, phrase[:k]], counts[lang, phrase[k:]])]]
            score, _, l, r = min(cuts)
            kept.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, words[lang], -score) for lang, rows in kept.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)}


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 3000)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 700)
    monkeypatch.setattr(phrases, "PART", 300)
    rng = random.Random(3)
    word = lambda: rng.choice(["The", "red", "fox", "Él", "ran", "home", "x\u00a0y", "é", "far"] + [f"w{i}" for i in range(60)])
    fixed = ["in spite of", "New York", "a\tb c", "one, two. three"]
    docs = [(rng.choice(["en", "de", None, "und"]),
             "".join((rng.choice(fixed) if rng.random() < 0.2 else word()) + rng.choice([" ", " ", " ", "  ", ", ", "\n"])
                     for _ in range(rng.randint(0, 120)))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("fr", "rare words only"), (None, "one two three four " * 700)] + [docs[0]] * 12
    frame = spark.createDataFrame(docs, "lang string, text string")
    for top in (2000, 7):
        assert {tuple(r) for r in collocations(spark, frame, top).collect()} == brute_force(docs, top)
    assert collocations(spark, frame.limit(0)).collect() == []
