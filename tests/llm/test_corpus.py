"""Near duplicates, test items, vectors, quality and toxicity against brute force or held-out rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from reelmart.llm import contamination, near_duplicates, quality, similar_vectors, toxicity
from reelmart.llm.words import in_parts


def _components(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def _shingles(text, size):
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rnd = random.Random(1)
    texts = []
    for _ in range(12):
        base = [f"w{rnd.randrange(500)}" for _ in range(rnd.randint(3, 120))]
        for _ in range(6):
            copy = [w if rnd.random() > 0.01 else "changed" for w in base]
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [_shingles(t, 3) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = _components(range(len(texts)), linked)
    got = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), c, c == i) for i, c in want.items()}
    odd = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.kept for r in odd)


def test_items_equal_brute_force(spark, odd_docs):
    rnd = random.Random(2)
    items = [[f"q{i}x{k}" for k in range(rnd.randint(5, 60))] for i in range(30)]
    texts = []
    for i in range(60):
        words = [f"w{rnd.randrange(5000)}" for _ in range(rnd.randint(0, 3000))]
        item = items[i % 30]
        part = item if i < 30 else item[:max(1, int(len(item) * rnd.random()))]
        at = rnd.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + part + words[at:]))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    table = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in enumerate(items)] + [(90, None), (91, "too short")], "item_id long, text string")
    want = {(100 + i, k) for i, t in enumerate(texts) for k, w in enumerate(items)
            if 100 * len(_shingles(t, 5) & _shingles(" ".join(w), 5)) >= 80 * len(_shingles(" ".join(w), 5))}
    assert {(r.doc_id, r.item_id) for r in contamination.find_items(docs, table).collect()} == want
    assert contamination.find_items(docs, table.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 64)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16))
    vectors = np.concatenate([centres[i % 8] + rng.normal(size=16) * rng.uniform(0, 0.6) for i in range(300)]).reshape(300, 16).astype(np.float32)
    vectors[10] = vectors[11] = vectors[12]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (904, [])]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = _components(range(300), np.argwhere(linked).tolist()) | {i: i for i in range(900, 905)}
    got = {r.vec_id: r for r in similar_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert [got[i].n_links for i in range(300)] == linked.sum(axis=1).tolist() and got[900].n_links == 0


def test_vectors_link_across_cells_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 16)
    monkeypatch.setattr(similar_vectors, "CELLS", 12)
    vectors = np.random.default_rng(5).normal(size=(600, 3))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.99
    np.fill_diagonal(linked, False)
    want = _components(range(600), np.argwhere(linked).tolist())
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in similar_vectors.link_vectors(table, 0.99).collect()}
    assert [got[i].n_links for i in range(600)] == linked.sum(axis=1).tolist()
    assert {i: r.component_id for i, r in got.items()} == want


def test_short_items_are_found_by_their_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: who wrote  HAMLET first"), (2, "who wrote"), (3, "who wrote Hamlets"), (4, None), (5, ""),
                                  (6, "x " * 50_000 + "who wrote hamlet who wrote hamlet")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet"), (8, "who wrote hamlet"), (9, "wrote"), (10, ""), (11, None), (None, "x")],
                                  "item_id long, text string")
    got = sorted(tuple(r) for r in contamination.find_items(docs, items).collect())
    assert got == sorted([(d, i, 1, 1) for d in (1, 6) for i in (7, 8)] + [(d, 9, 1, 1) for d in (1, 2, 3, 6)])


def _sentences(rnd, letters, n):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(n))


def test_quality_rejects_what_reads_unlike_trusted_text(spark, odd_docs):
    rnd = random.Random(6)
    good = [(100 + i, _sentences(rnd, "aeinrst", rnd.randint(5, 80)), "en") for i in range(300)]
    bad = [(500 + i, _sentences(rnd, "%$#xqz|", 40), "en") for i in range(20)]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame(good + bad, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(i, 1) for i, _, _ in good[:240]], "doc_id long, quality int")
    got = {r.doc_id: r.accepted for r in quality.judge_quality(docs, labels).collect()}
    assert sum(got[i] for i, _, _ in good[240:]) >= 54 and not any(got[i] for i, _, _ in bad)
    assert not got[1] and not got[2]
    assert quality.judge_quality(docs, labels.limit(0)).where("accepted").count() > 170


def test_quality_judges_rows_alone_in_several_passes(spark, monkeypatch):
    rnd = random.Random(7)
    rows = [(None if i % 3 == 0 else i // 4, _sentences(rnd, "aeinrst", rnd.randint(5, 80)), "en" if i % 2 else None) for i in range(200)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")

    def judged():
        return sorted((str(r.doc_id), str(r.lang), round(r.perplexity, 6), r.accepted) for r in quality.judge_quality(docs, labels).collect())

    want = judged()
    monkeypatch.setattr(quality, "GRAMS_A_PASS", 5000)
    assert len(want) == 220 and judged() == want


def test_every_trusted_text_is_counted(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 90, "ab" * (i % 7)) for i in range(100)] + [(None, "abc"), (5, None)], "doc_id long, text string")
    ids = spark.range(80).withColumnRenamed("id", "doc_id")
    want = {tuple(r) for r in quality.trusted_counts(docs, ids).collect()}
    assert sum(n for _, n in want) == sum(2 * (i % 7) for i in range(100) if i % 90 < 80)
    monkeypatch.setattr(quality, "IDS_A_PASS", 15)
    assert {tuple(r) for r in quality.trusted_counts(docs, ids).collect()} == want


def test_toxicity_on_held_out_documents(spark, odd_docs):
    # Made-up insults.
    rnd = random.Random(8)
    rows = []
    for i in range(400):
        words = _sentences(rnd, "aeinrstol", 60).split()
        for _ in range(4 * (i % 4 == 0)):
            words.insert(rnd.randrange(60), rnd.choice(["blarghead", "snotwit", "Bl4rghead", "ѕnotwit"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id < 250"))
    scored = toxicity.score(docs, lexicon).join(docs.select("doc_id", "toxic"), "doc_id").where("doc_id >= 250")
    assert scored.where((F.col("score") >= 0.3) != (F.col("toxic") == 1)).count() <= 2
    assert toxicity.score(odd_docs, lexicon).where("score < 0.3").count() == odd_docs.count()
    harmless = toxicity.Lexicon({"trash": 5.0}, ("trash can",))
    found = toxicity.score(spark.createDataFrame([(1, "a trash can"), (2, "you trash"), (3, "you tr4sh")], "doc_id long, text string"), harmless)
    one, two, three = (r.score for r in found.orderBy("doc_id").collect())
    assert one < two == three


def test_long_columns_of_texts_are_read_in_small_ranges():
    texts = ["a" * 100_000, None] * 20
    parts = list(in_parts(texts))
    assert [k for a, b in parts for k in range(a, b)] == list(range(40))
    assert max(sum(len(t or "") for t in texts[a:b]) for a, b in parts) <= 500_000
