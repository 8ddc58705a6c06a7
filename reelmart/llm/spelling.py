"""Grouping spelling variants of the words in a corpus.

Two words are near if one edit of one letter turns one into the other.  An edit
leaves one half of a word as it is, so each half is matched exactly, and the
match is then extended across the other half with one error.  Both run on a
full-text index of the vocabulary, in which every word stands between
delimiters: a match is an interval of suffix ranks, and a letter more is two
counts away.  The index has two sides, the words and their mirror images, so
matches grow to the left from a word's end and to the right from its beginning.

A shard of the index holds the words that share halves, so a word asks two
shards only.  A large shard is split further.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import materialize

#: Letters in a word, and times it occurs, at least.
LETTERS, OCCURRENCES = 7, 2
#: How many times as frequent as a word its form must be.
RATIO = 10
#: One in so many words of a document, by checksum, loses a letter.
DAMAGED = 31
#: Words in a shard of the index, about, and in a part of a large shard.
SHARD, PART = 20_000, 100_000


def _counted(letters: int):
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{letters},}}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: Counter[str] = Counter()
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                own = Counter(runs.findall((text or "").encode().lower().decode()))  # bytes: only A-Z change
                start = zlib.crc32(f"{doc}:".encode())
                for word, n in own.items():
                    h = zlib.crc32(word.encode(), start)
                    if h % DAMAGED == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < letters:
                            continue
                    totals[word] += n
                if len(totals) > 500_000:
                    yield pd.DataFrame({"word": list(totals), "n": list(totals.values())})
                    totals.clear()
            if totals:
                yield pd.DataFrame({"word": list(totals), "n": list(totals.values())})

    return run


def count_words(docs: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word, n`` of all words of ``docs``, after one word in 31 of each document has lost a letter."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), "text")
    return (rows.mapInPandas(_counted(letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= occurrences))


class Index:
    """A full-text index of distinct words in ascending order, each after a delimiter."""

    def __init__(self, words: list[str]):
        lengths = np.array([len(w) for w in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.letters, codes = np.unique(chars, return_inverse=True)
        self.starts = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
        text = np.zeros(len(chars) + len(words), np.int64)
        inside = np.ones(len(text), bool)
        inside[self.starts] = False
        text[inside] = codes + 1
        # Suffixes by twice as many characters in each step.  A delimiter ranks by the word after it.
        rank = text + len(words) - 1
        rank[self.starts] = np.arange(len(words))
        step = 1
        while True:
            keys = rank * (len(text) + 1 + len(words) + len(self.letters)) + np.roll(rank, -step)
            order = np.argsort(keys, kind="stable")
            new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) > 0)))
            rank[order] = new
            if new[-1] == len(text) - 1:
                break
            step *= 2
        before = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(self.letters) + 1))[:-1]))
        padded = np.full(-(-(len(text) + 1) // 64) * 64, -1)
        padded[:len(text)] = before
        self.before = before
        self._bits = np.stack([np.packbits(padded == c, bitorder="little").view("<u8") for c in range(len(self.letters) + 1)])
        self._counts = np.cumsum(np.bitwise_count(self._bits), axis=1, dtype=np.int64) - np.bitwise_count(self._bits)

    def codes(self, chars: np.ndarray) -> np.ndarray:
        """Letters as the index numbers them; -1 for a letter it does not have."""
        at = np.minimum(np.searchsorted(self.letters, chars), len(self.letters) - 1)
        return np.where(self.letters[at] == chars, at + 1, -1)

    def _rank(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        block, mask = row >> 6, (np.uint64(1) << (row & 63).astype(np.uint64)) - np.uint64(1)
        return self.first[code] + self._counts[code, block] + np.bitwise_count(self._bits[code, block] & mask)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the same matches with one more letter to their left; empty where there is none."""
        known = np.maximum(code, 0)
        return self._rank(known, low), np.where(code >= 0, self._rank(known, high), 0)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which letters may stand to the left of each interval's matches: pairs of an interval and a letter."""
        wide = high - low > len(self.letters)
        few = np.flatnonzero(~wide)
        sizes = (high - low)[few]
        rows = np.repeat(low[few] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        pairs = np.unique(np.repeat(few, sizes) * (len(self.letters) + 1) + self.before[rows])
        at, code = pairs // (len(self.letters) + 1), pairs % (len(self.letters) + 1)
        every = np.repeat(np.flatnonzero(wide), len(self.letters))
        letters = np.tile(np.arange(1, len(self.letters) + 1), int(wide.sum()))
        return np.concatenate((at[code > 0], every)), np.concatenate((code[code > 0], letters))


def near_words(index: Index, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word and an indexed word that differ by one letter, left of the last ``exact`` letters.

    Each pair comes once: among equal letters side by side, the leftmost is the one deleted or inserted.
    """
    chars = index.codes(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"))
    starts = np.cumsum([0, *(len(w) for w in words)])

    def letter(word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The letter at a position; a delimiter before the first one."""
        return np.where(at >= 0, chars[starts[word] + np.maximum(at, 0)], 0)

    word, at = np.arange(len(words)), np.diff(starts) - 1
    low, high = np.zeros(len(words), np.int64), np.full(len(words), len(index.starts))
    middle, done = at - exact, []
    while (open_ := at > middle).any():
        low[open_], high[open_] = index.extend(low[open_], high[open_], letter(word[open_], at[open_]))
        at[open_] -= 1
        alive = low < high
        done.append([x[alive & (at == middle)] for x in (word, at, low, high)])
        going = alive & (at > middle)
        word, at, low, high, middle = (x[going] for x in (word, at, low, high, middle))
    clean = [np.concatenate(x) for x in zip(*done, strict=True)] if done else [word, at, low, high]
    spent = [x[:0] for x in clean]
    found = []
    while clean[0].size or spent[0].size:
        word, at, low, high = clean
        own = letter(word, at)
        pair, code = index.letters_before(low, high)
        other = code != own[pair]
        pair, code = pair[other], code[other]
        more = index.extend(low[pair], high[pair], code)
        replaced, dropped = at[pair] >= 0, (at >= 0) & (own != letter(word, at - 1))
        branches = [
            (word[pair], at[pair], *more),  # a letter inserted
            (word[pair][replaced], at[pair][replaced] - 1, more[0][replaced], more[1][replaced]),
            (word[dropped], at[dropped] - 1, low[dropped], high[dropped])]
        going = at >= 0
        clean = [word[going], at[going] - 1, *index.extend(low[going], high[going], own[going])]
        word, at, low, high = spent
        low, high = index.extend(low, high, letter(word, at))
        whole = (at < 0) & (low < high)
        found.append((word[whole], low[whole]))
        spent = [np.concatenate(x) for x in zip((word[at >= 0], at[at >= 0] - 1, low[at >= 0], high[at >= 0]), *branches, strict=True)]
        clean, spent = ([x[state[2] < state[3]] for x in state] for state in (clean, spent))
    if not found:
        return word[:0], word[:0]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _begin_alike(a: list[str], b: list[str], letters: np.ndarray) -> np.ndarray:
    return np.array([x[:n] == y[:n] for x, y, n in zip(a, b, letters.tolist(), strict=True)], bool)


def _searched(rows: pd.DataFrame) -> pd.DataFrame:
    """For one part of a shard: how many near words each asking word has there, and the most frequent one."""
    empty = pd.DataFrame({"word": [], "near": [], "form": [], "form_n": []}, dtype=object)
    mirrored = bool(rows["mirrored"].iloc[0])
    known = rows[rows["indexed"]].drop_duplicates("word")
    asking = rows.loc[rows["asks"], "word"].drop_duplicates().tolist()
    if known.empty or not asking:
        return empty
    turned = sorted((w[::-1] if mirrored else w, w, n) for w, n in zip(known["word"], known["n"], strict=True))
    lengths = np.array([len(w) for w in asking])
    exact = lengths // 2 if mirrored else lengths - lengths // 2
    word, near = near_words(Index([t[0] for t in turned]), [w[::-1] for w in asking] if mirrored else asking, exact)
    found = pd.DataFrame({"word": [asking[i] for i in word], "form": [turned[i][1] for i in near], "form_n": [turned[i][2] for i in near]})
    if not mirrored:  # words that also begin alike are found from their beginnings
        found = found[~_begin_alike(found["word"].tolist(), found["form"].tolist(), lengths[word] // 2)]
    if found.empty:
        return empty
    found = found.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    best = found.drop_duplicates("word").set_index("word")
    best["near"] = found.groupby("word").size()
    return best.reset_index()[["word", "near", "form", "form_n"]].astype({"word": object, "form": object})


def _shards(words: DataFrame, shards: int) -> DataFrame:
    """Every word under the shards of its halves, as one that asks there, is indexed there, or both.

    A near word may be one letter longer or shorter, so a word is indexed under the halves it would have then.
    """
    length = F.length("word")
    sides = []
    for mirrored in (True, False):
        sizes = [F.floor((length + d) / 2) if mirrored else F.ceil((length + d) / 2) for d in (-1, 0, 1)]
        for size, asks in zip(sizes, (False, True, False), strict=True):
            half = F.substring("word", F.lit(1), size) if mirrored else F.substring("word", length - size + 1, size)
            twice = F.lit(True) if asks else size != sizes[1]
            sides.append(F.when(twice, F.struct(F.lit(mirrored).alias("mirrored"), F.pmod(F.xxhash64(half), F.lit(shards)).alias("shard"), F.lit(asks).alias("asks"))))
    return words.select("word", "n", F.explode(F.array_compact(F.array(*sides))).alias("at")).select("word", "n", "at.*")


def find_forms(words: DataFrame) -> DataFrame:
    """Near words and forms: ``word, n, n_near, form, form_n`` for a table ``word, n`` of distinct words.

    ``form`` is the most frequent near word (of equally frequent ones the first in code-point order),
    if it occurs ten times as often.
    """
    words = materialize(words, "spelling")
    shards = ceil(4 * words.count() / SHARD) or 1
    placed = _shards(words, shards)
    parts = placed.groupBy("mirrored", "shard").agg(F.ceil(F.count("*") / PART).alias("parts"))
    placed = placed.join(parts, ["mirrored", "shard"]).withColumn("home", F.pmod(F.xxhash64("word"), "parts"))
    # In a shard of several parts, each part of the words asks each part of the index.
    every = F.explode(F.expr("""array_distinct(flatten(transform(sequence(0L, parts - 1), k -> array(
        struct(home AS asking, k AS part), struct(k AS asking, home AS part)))))"""))
    placed = placed.withColumn("to", every).select(
        "mirrored", "shard", "to.*", "word", "n", (F.col("asks") & (F.col("to.asking") == F.col("home"))).alias("asks"),
        (F.col("to.part") == F.col("home")).alias("indexed"))
    near = placed.groupBy("mirrored", "shard", "asking", "part").applyInPandas(_searched, "word string, near long, form string, form_n long")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    frequent = -F.col("best.less") >= RATIO * F.col("n")
    return words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"))


def group_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants in a corpus: ``word, form, root, n, n_near, form_n``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    runs of Latin letters, A-Z lower-cased; one in 31 of a document's words loses
    a letter first.  Words with fewer than seven letters or a single occurrence
    are left out.  ``form`` is the near word that a word most likely stands for,
    and ``root`` the last one when forms are followed, the word itself without one.

    A null or empty text has no words, a row without an id counts as one with an
    empty id, and repeated rows count each time.  Very long texts and words are
    read whole.  An empty table gives an empty result.
    """
    found = materialize(find_forms(count_words(docs)), "spelling")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is ten times as frequent as the one before, which bounds a chain; every step doubles what is followed.
    for _ in range(ceil(log2(max(1, len(str(most)))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
