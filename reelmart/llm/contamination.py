"""Finding short test items inside long documents.

A test item is a small set of word shingles and a document a large one, so the
MinHash of a whole document says little about an item in it.  Items are
therefore partitioned by size, and a document is searched in windows about as
long as the items of each partition, where a contained item makes up much of a
window.  An item that shares a MinHash with a window is a candidate; it is
confirmed if enough of its shingles occur in the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import distinct, hashed_words, in_parts, mix, shingles

#: Words in a shingle.
SIZE = 5
#: MinHashes per window.  A window has less than four times an item's shingles,
#: so an item with four fifths of its shingles there shares each with a
#: probability of 0.19 or more, and none of 48 with one of 4e-5 at most.
HASHES = 48
#: Characters of items searched for in one pass over the documents.  They are
#: sent to every task, so this bounds what is sent.
CHARS_A_PASS = 20_000_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _least(values: np.ndarray, at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of every ``step`` values of each text, and where each text's begin."""
    blocks = -(-np.diff(at) // step)
    starts = np.concatenate(([0], np.cumsum(blocks)))
    first = np.repeat(at[:-1] - step * starts[:-1], blocks) + step * np.arange(starts[-1])
    return np.minimum.reduceat(values, first), starts


class _Index:
    """Items by size class: those of 2**(k-1) + 1 to 2**k shingles are in class k."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, at: np.ndarray, short: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.ids, self.values, self.at, self.short = ids, values, at, short
        classes = np.ceil(np.log2(np.diff(at))).astype(int)
        self.classes = sorted(set(classes.tolist()))
        self.tables = {}
        for k in self.classes:
            items = np.flatnonzero(classes == k)
            for h, factor in enumerate(_FACTORS):
                least = np.array([(values[at[i]:at[i + 1]] * factor).min() for i in items])
                order = np.argsort(least)
                self.tables[k, h] = least[order], items[order]

    def search_short(self, words: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and the id of an item of fewer than five words that stands in it."""
        found: set[tuple[int, int]] = set()
        for size, (sequences, ids) in self.short.items():
            runs, at = shingles(words, starts, size)
            hits = np.flatnonzero(np.isin(runs, sequences))
            low, high = np.searchsorted(sequences, runs[hits]), np.searchsorted(sequences, runs[hits], "right")
            texts = np.searchsorted(at, hits, "right") - 1
            for text, i, j in set(zip(texts.tolist(), low.tolist(), high.tolist(), strict=True)):
                found.update((text, item) for item in ids[i:j].tolist())
        return found

    def search(self, values: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Candidate pairs of a text and an item that share a MinHash of a window."""
        full = np.flatnonzero(np.diff(starts))
        found: set[tuple[int, int]] = set()
        if not full.size:
            return found
        for h, factor in enumerate(_FACTORS):
            blocks, at, width = values * factor, np.append(starts[:-1][full], starts[-1]), 1
            for k in self.classes:
                blocks, at = _least(blocks, at, (1 << k) // width)
                width = 1 << k
                # A window is a block and the next one of the same text.
                windows = np.minimum(blocks, np.append(blocks[1:], blocks[-1]))
                windows[at[1:] - 1] = blocks[at[1:] - 1]
                least, items = self.tables[k, h]
                low = np.searchsorted(least, windows)
                hits = np.flatnonzero(least[np.minimum(low, len(least) - 1)] == windows)
                high = np.searchsorted(least, windows[hits], "right")
                texts = full[np.searchsorted(at, hits, "right") - 1]
                for text, i, j in zip(texts.tolist(), low[hits].tolist(), high.tolist(), strict=True):
                    found.update((text, item) for item in items[i:j].tolist())
        return found


def _search(index, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = index.value
        for batch in batches:
            ids, texts, rows = batch["doc_id"].array, batch["text"].tolist(), []
            for a, b in in_parts(texts):
                words, words_at = hashed_words(texts[a:b])
                rows += [(ids[a + text], item, 1, 1) for text, item in sorted(items.search_short(words, words_at))]
                values, starts = shingles(words, words_at, SIZE)
                for text, item in sorted(items.search(values, starts)):
                    own = items.values[items.at[item]:items.at[item + 1]]
                    common = int(np.isin(own, values[starts[text]:starts[text + 1]]).sum())
                    if 100 * common >= percent * len(own):
                        rows.append((ids[a + text], int(items.ids[item]), common, len(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "common", "n_shingles"])

    return run


def find_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Which documents hold which test items: ``doc_id, item_id, common, n_shingles``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs without white space,
    A-Z lower-cased.  An item is found if ``percent`` hundredths of its distinct
    shingles of five words occur in the document, in a passage of about the
    item's length.  An item of fewer words is a single shingle, its whole sequence
    of words, and is found wherever this occurs.

    Items without words and items without an id are not searched for.  Repeated items and documents give repeated results.  An
    empty table gives an empty result.  Items are sent to the documents in
    passes of bounded size; documents are not shuffled.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(chars / CHARS_A_PASS))
    found = None
    for k in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow().to_pandas()
        words, starts = hashed_words(part["text"])
        values, at = distinct(*shingles(words, starts, SIZE))
        ids, counts = part["item_id"].to_numpy(), np.diff(starts)
        short = {}
        for size in range(1, SIZE):
            chosen = np.flatnonzero(counts == size)
            if chosen.size:
                chosen = chosen[np.argsort(values[at[chosen]])]
                short[size] = values[at[chosen]], ids[chosen]
        long = np.flatnonzero(counts >= SIZE)
        values = np.concatenate([values[at[i]:at[i + 1]] for i in long]) if long.size else values[:0]
        at = np.concatenate(([0], np.cumsum(np.diff(at)[long])))
        index = spark.sparkContext.broadcast(_Index(ids[long], values, at, short))
        hits = docs.mapInPandas(_search(index, percent), "doc_id long, item_id long, common long, n_shingles long")
        found = hits if found is None else found.union(hits)
    return found
