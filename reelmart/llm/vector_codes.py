"""Short codes for vectors: each part is replaced by its nearest codebook entry.

Codebooks are learned by k-means in whole numbers, so every machine gets the
same ones.  Most vectors keep their entry from one round to the next, and that
can be shown without looking at the other entries: each part remembers how far
its second nearest entry was and in which round that was measured.  All earlier
codebooks are kept, so an entry's true displacement since then is known.  It is
the length of the sum of its moves, which is shorter than the sum of their
lengths.  Only parts whose entry is not clearly nearer than that bound are
compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import materialize

#: Whole-number steps in one unit of a vector's component.
SCALE = 1024
#: Larger components, in steps, count as this: so squares and their sums stay exact.
LARGEST = 1 << 20
#: Allowance for rounding where a bound rules out other entries.
SLACK = 1e-6


def _displacements(books: list[np.ndarray]) -> np.ndarray:
    """By round, part and entry: how far any *other* entry has moved since that round, at most."""
    moves = np.stack([np.sqrt(((books[-1] - book) ** 2).sum(axis=2)) for book in books])
    order = np.sort(moves, axis=2)
    most = np.repeat(order[:, :, -1:], moves.shape[2], axis=2)
    if moves.shape[2] > 1:
        np.put_along_axis(most, moves.argmax(axis=2)[:, :, None], order[:, :, -2:-1], axis=2)
    return most


def nearest(vectors: np.ndarray, books: list[np.ndarray], state: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Each part's nearest entry in the last of ``books``.

    ``vectors`` is by row, part and position, and ``state`` what the round before
    returned.  Returns the new state, the squared distances and how many parts
    were compared with all entries.
    """
    rows, parts, _ = vectors.shape
    book, now, rescanned = books[-1], len(books) - 1, 0
    if state is None:
        state = np.zeros(rows, np.dtype([("code", "u1", parts), ("stamp", "u1", parts), ("bound", "<f4", parts)]))
    state, distances, displaced = state.copy(), np.zeros((rows, parts)), _displacements(books)
    for p in range(parts):
        own, code = vectors[:, p], state["code"][:, p]
        distances[:, p] = ((own - book[p][code]) ** 2).sum(axis=1)
        spare = state["bound"][:, p] - displaced[state["stamp"][:, p], p, code] * (1 + SLACK)
        again = np.flatnonzero(np.sqrt(distances[:, p]) * (1 + SLACK) >= spare)
        rescanned += len(again)
        for i in range(0, len(again), 4096):
            at = again[i:i + 4096]
            every = (own[at] ** 2).sum(axis=1)[:, None] - 2 * (own[at] @ book[p].T) + (book[p] ** 2).sum(axis=1)
            best = every.argmin(axis=1)
            distances[at, p], state["code"][at, p], state["stamp"][at, p] = every[np.arange(len(at)), best], best, now
            every[np.arange(len(at)), best] = np.inf
            state["bound"][at, p] = np.sqrt(every.min(axis=1)) * (1 - SLACK)
    return state, distances, rescanned


def _steps(embeddings: pd.Series, parts: int) -> np.ndarray:
    """Components in whole steps, by row, part and position; the last part may end in zeros."""
    steps = np.clip(np.floor(np.stack(embeddings.to_list()).astype(float) * SCALE), -LARGEST, LARGEST)
    width = -(-steps.shape[1] // parts)
    return np.pad(steps, ((0, 0), (0, parts * width - steps.shape[1]))).reshape(len(steps), parts, width)


def _stored(column: pd.Series, kind: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _assigned(books: list[np.ndarray], kind: str, last: bool):
    parts, _, width = books[0].shape
    record = np.dtype([("code", "u1", parts), ("stamp", "u1", parts), ("bound", "<f4", parts)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            first = "embedding" in batch
            vectors = _steps(batch["embedding"], parts) if first else _stored(batch["vector"], kind).reshape(-1, parts, width).astype(float)
            before = None if first else _stored(batch["state"], record)
            state, distances, _ = nearest(vectors, books, before)
            out = batch[["vec_id", "carried"]].copy()
            if last:
                out["code"], out["error"] = [c.tobytes() for c in state["code"]], distances.sum(axis=1).astype(np.int64)
            else:
                out["vector"] = [v.tobytes() for v in vectors.astype(kind)] if first else batch["vector"]
                out["state"] = [s.tobytes() for s in state]
                out["before"] = None if first else [s.tobytes() for s in before["code"]]
                out["moved"] = True if first else (state["code"] != before["code"]).any(axis=1)
            yield out

    return run


def _changes(shape: tuple[int, int, int], kind: str):
    """How sums and counts of the entries change by the vectors that moved, once per task."""
    parts, entries, width = shape
    record = np.dtype([("code", "u1", parts), ("rest", "V", 5 * parts)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((parts, width + 1, entries), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors = _stored(batch["vector"], kind).reshape(-1, parts, width)
            known = batch["before"].notna().to_numpy()
            sides = [(1, vectors, _stored(batch["state"], record)["code"])]
            if known.any():
                sides.append((-1, vectors[known], _stored(batch["before"][known], "u1").reshape(-1, parts)))
            for sign, own, codes in sides:
                for p in range(parts):
                    for k in range(width):
                        sums[p, k] += sign * np.bincount(codes[:, p], own[:, p, k], entries).astype(np.int64)
                    sums[p, width] += sign * np.bincount(codes[:, p], minlength=entries)
        at = np.argwhere(sums)
        yield pd.DataFrame({"part": at[:, 0], "position": at[:, 1], "entry": at[:, 2], "value": sums[tuple(at.T)]})

    return run


def compress(vectors: DataFrame, carry: Sequence[str] = (), parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers).  The
    first result has ``vec_id``, the columns named in ``carry``, ``code`` (a byte
    per part) and ``error`` (squared distances to the entries, in steps of 1/1024,
    summed over the parts).  Codebooks start as the vectors with the smallest ids.

    Vectors that are null or empty, that hold null or non-finite components, or
    whose length differs from that of the smallest id's vector, are left out.
    Components beyond 1,024 count as 1,024.  Vectors without an id and repeated
    rows are coded like others.  Equally near entries: the first one is taken.  An
    empty table gives an empty result and codebooks without entries.

    Vectors stay where they lie.  Only sums per entry are shuffled.
    """
    if entries > 256:
        raise ValueError(f"a code has one byte for each part, which is too little for {entries} entries")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"), "embedding").where(
        "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    unnamed = F.isnull("vec_id")
    first, largest = rows.agg(F.min(F.struct(unnamed, "vec_id", F.size("embedding").alias("length"))),
                              F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding")))).first()
    rows = rows.where(F.size("embedding") == (first.length if first else 0))
    start = rows.orderBy(unnamed, "vec_id", "embedding").select("embedding").limit(entries).toPandas()  # one codebook
    carried = rows.schema["carried"].dataType.simpleString()
    if start.empty:
        return rows.select("vec_id", *(f"carried.{c}" for c in carry), F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), int)
    books = [_steps(start["embedding"], parts).transpose(1, 0, 2)]
    kind = "<i2" if largest * SCALE < 1 << 15 else "<i4"
    sums = np.zeros((parts, books[0].shape[2] + 1, books[0].shape[1]), np.int64)
    for _ in range(rounds):
        rows = materialize(rows.mapInPandas(_assigned(books, kind, last=False), (
            f"vec_id long, carried {carried}, vector binary, state binary, before binary, moved boolean")), "vector_codes")
        changes = rows.where("moved").select("vector", "state", "before").mapInPandas(
            _changes(books[0].shape, kind), "part int, position int, entry int, value long")
        changes = changes.groupBy("part", "position", "entry").agg(F.sum("value").alias("value")).toPandas()  # one codebook
        sums[changes["part"], changes["position"], changes["entry"]] += changes["value"].to_numpy()
        counts = sums[:, -1:]
        books.append(np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), books[-1].transpose(0, 2, 1)).transpose(0, 2, 1).astype(float))
    coded = rows.mapInPandas(_assigned(books, kind, last=True), f"vec_id long, carried {carried}, code binary, error long")
    return coded.select("vec_id", *(f"carried.{c}" for c in carry), "code", "error"), books[-1].astype(int)
