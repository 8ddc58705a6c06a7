"""Vector codes against plain k-means that compares every part with every entry."""

import numpy as np

from reelmart.llm import vector_codes


def _plain(vectors, parts, entries, rounds):
    steps = np.floor(vectors.astype(float) * 1024).astype(int).reshape(len(vectors), parts, -1)
    book = steps[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        far = ((steps[:, :, None] - book[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        if r < rounds:
            for p in range(parts):
                for k in set(codes[:, p].tolist()):
                    own = steps[codes[:, p] == k, p]
                    book[p, k] = own.sum(axis=0) // len(own)
    return codes, far.min(axis=2).sum(axis=1), book


def _table(spark, vectors, extra=()):
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + list(extra), "vec_id long, embedding array<float>, code int").repartition(3)


def test_codes_equal_plain_k_means(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(40, 16))[rng.integers(0, 40, 900)] + 0.3 * rng.normal(size=(900, 16))).astype(np.float32)
    vectors[5] = vectors[6] = vectors[700]  # ties between entries
    odd = [(5000, None, 1), (5001, [], 1), (5002, [1.0, None] * 8, 1), (5003, [float("nan")] * 16, 1), (5004, [float("inf")] * 16, 1), (5005, [1.0], 1)]
    coded, book = vector_codes.compress(_table(spark, vectors, odd), carry=["code"], entries=32)
    codes, errors, want = _plain(vectors, 4, 32, 4)
    got = sorted(coded.toDF("vec_id", "carried", "code", "error").collect())
    assert [(r.vec_id, r.carried, list(r.code), r.error) for r in got] == [
        (i, i % 3 or None, codes[i].tolist(), errors[i]) for i in range(900)]
    assert (book == want).all()


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(2)
    vectors = np.floor(1024 * (rng.normal(size=(64, 2, 8))[rng.integers(0, 64, 3000)] + 0.05 * rng.normal(size=(3000, 2, 8))))
    books, state, spared = [vectors[:64].transpose(1, 0, 2)], None, 0
    for _ in range(6):
        state, distances, rescanned = vector_codes.nearest(vectors, books, state)
        plain, far, _ = vector_codes.nearest(vectors, books[-1:], None)
        assert (state["code"] == plain["code"]).all() and (distances == far).all()
        spared += 6000 - rescanned
        book = books[-1].copy()
        for p in range(2):
            for k in set(state["code"][:, p].tolist()):
                book[p, k] = vectors[state["code"][:, p] == k, p].mean(axis=0) // 1
        books.append(book)
    assert spared > 6000


def test_few_or_no_vectors(spark):
    vectors = np.array([[300.0, 2, 3, 4, 5, 6], [-2000, 2, 3, 4, 5, 6]], np.float32)  # the last part is shorter
    table = _table(spark, vectors, [(None, [0.5] * 6, 1), (None, None, None)])
    coded, book = vector_codes.compress(table)
    assert book.shape == (4, 3, 2) and book[0, 1].tolist() == [-(1 << 20), 2048] and book[3].tolist() == [[0, 0]] * 3
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in coded.collect()) == [
        ("0", b"\0\0\0\0", 0), ("1", b"\1\0\0\0", 0), ("None", b"\2\2\2\0", 0)]
    empty, book = vector_codes.compress(table.limit(0), carry=["code"])
    assert empty.count() == 0 and book.size == 0
