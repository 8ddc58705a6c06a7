"""Spelling variants against a version that compares all words."""

import random
import re
import zlib
from collections import Counter

from reelmart.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1:] if len(a) < len(b) else a[k + 1:] == b[k + 1:]


def _plain(docs):
    counts = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            counts[word if h % 31 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, near = {}, {}
    for word, n in counts.items():
        others = [v for v in counts if _near(word, v)]
        near[word] = len(others)
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w] or "", root(w), n, near[w], counts.get(forms[w], 0)) for w, n in counts.items())


def _rows(found):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())


def _docs(rnd):
    """Made-up words with long chains of variants, doubled letters and accents."""
    words = ["".join(rnd.choices("abé", k=rnd.randint(7, 9))) for _ in range(80)] + ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "Éaaaaaa", "éaaaaaa"]
    rows = [(i, " ".join(rnd.choice(words).upper() if rnd.random() < 0.1 else rnd.choice(words) for _ in range(60))) for i in range(60)]
    chain = [("rotation", 1500), ("rotatiom", 150), ("rotatoim", 0), ("rotatim", 15), ("rotaim", 3), ("rtatim", 2), ("rtatims", 2)]
    return rows + [(100 + i, f"{word} " * n) for i, (word, n) in enumerate(chain)] + [(None, "without an id " * 3), (7, None), (8, ""), (9, "x" * 30_000 + " " + "x" * 30_000)]


def test_variants_equal_brute_force(spark, odd_docs):
    rows = _docs(random.Random(3)) + [(r.doc_id, r.text) for r in odd_docs.collect()]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in rows], "doc_id long, text string, word string, n long").repartition(3)
    got = _rows(spelling.group_variants(docs))
    assert got == _plain(rows)
    assert any(r[1] and r[1] != r[2] for r in got)  # a form that has a form itself
    assert spelling.group_variants(docs.limit(0)).count() == 0


def test_large_shards_are_split(spark, monkeypatch):
    rows = _docs(random.Random(4))
    monkeypatch.setattr(spelling, "SHARD", 100)
    monkeypatch.setattr(spelling, "PART", 20)
    assert _rows(spelling.group_variants(spark.createDataFrame(rows, "doc_id long, text string"))) == _plain(rows)
