"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first, so that look-alike letters and digits in place of
letters do not hide a word.  The lexicon holds word beginnings that toxic
documents use far more often than others; exception phrases take back matches
that are harmless.  A document's score depends on the weight it gathers and on
that weight per word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import hashed_words, shingles

#: Labelled documents that the lexicon is learned from, at most.
SAMPLE = 20_000
#: Entries of the lexicon and exceptions, at most: the most telling ones.
ENTRIES = 2_000
#: Letters that a word beginning in the lexicon has.
SHORTEST, LONGEST = 4, 12

#: Look-alikes of Latin letters in Cyrillic and Greek, and digits that stand for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
}
_FOLDED = str.maketrans(LOOK_ALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
_GAP = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """``text`` in lower case with look-alikes replaced, one space around each word."""
    return f" {_GAP.sub(' ', (text or '').lower().translate(_FOLDED)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights by word beginning, harmless phrases, and the score's three factors."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    factors: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found


def _gathered(automaton: ahocorasick.Automaton, text: str) -> float:
    """The weight of all words matched, each by its strongest entry, outside exceptions."""
    words: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in automaton.iter(text):
        begin = end + 1 - length
        if weight is None:
            harmless.append((begin, end))
        else:
            words[begin] = max(weight, words.get(begin, 0.0))
    return sum(w for begin, w in words.items() if not any(a <= begin < b for a, b in harmless))


def _features(lexicon: Lexicon, texts: pd.Series) -> np.ndarray:
    """One, the gathered weight and the gathered weight per hundred words, both on a logarithmic scale."""
    automaton = lexicon.automaton() if lexicon.weights else None
    out = np.ones((len(texts), 3))
    for i, text in enumerate(map(fold, texts)):
        weight = _gathered(automaton, text) if automaton else 0.0
        out[i, 1:] = math.log1p(weight), math.log1p(100 * weight / (20 + text.count(" ")))
    return out


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a weak pull to zero."""
    factors = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ factors, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(3)
        factors = factors + np.linalg.solve(curve, features.T @ (labels - p) - 0.1 * factors)
    return tuple(factors.tolist())


def _beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other documents use each word and word beginning, and how often."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    uses: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            own: Counter = Counter()
            for word, n in Counter(fold(text).split()).items():
                for k in range(SHORTEST, min(len(word), LONGEST) + 1):
                    own[word[:k]] += n
                own[f"{word} "] += n
            counts[toxic].update(own.keys())
            uses[toxic].update(own)
    for toxic in (0, 1):
        yield pd.DataFrame([(e, toxic, n, uses[toxic][e]) for e, n in counts[toxic].items()], columns=["entry", "toxic", "docs", "uses"])


def learn(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn a lexicon from the documents that ``labels`` (``doc_id, toxic``) marks.

    A sample of ``SAMPLE`` labelled documents at most is used, chosen by the
    hash of the id; of copies and near copies few count.  ``exceptions`` are
    harmless phrases to add to those learned.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(sample, "doc_id").select("text", "toxic")

    @F.pandas_udf("long")
    def least_shingle(texts: pd.Series) -> pd.Series:
        values, at = shingles(*hashed_words(texts), 3)
        return pd.Series([int(values[a:b].min() >> np.uint64(1)) if b > a else 0 for a, b in zip(at[:-1], at[1:], strict=True)])

    rows = rows.withColumn("like", least_shingle("text")).groupBy("like", "toxic").agg(F.min("text").alias("text")).persist()
    totals = dict(rows.groupBy("toxic").count().collect())
    if len(totals) < 2:
        rows.unpersist()
        return Lexicon({}, exceptions)
    sides = [F.sum(F.when(F.col("toxic") == t, F.col(c)).otherwise(0)).alias(f"{c}{t}") for t in (0, 1) for c in ("docs", "uses")]
    used = rows.mapInPandas(_beginnings, "entry string, toxic int, docs long, uses long").groupBy("entry").agg(*sides)
    all0, all1 = totals[0], totals[1]
    ratio = (F.col("uses1") + 0.5) / all1 / ((F.col("uses0") + 0.5) / all0)
    strength = F.col("docs1") * F.log((F.col("docs1") + 0.5) / all1 / ((F.col("docs0") + 0.5) / all0))
    telling = (used.where("docs1 >= 4").withColumns({"weight": F.log(ratio), "strength": strength})
               .where(f"weight > {math.log(8)} AND strength > 12").orderBy(F.desc("strength"), F.length("entry"), "entry").limit(ENTRIES).collect())
    weights: dict[str, float] = {}
    for row in sorted(telling, key=lambda r: (len(r["entry"].strip()), r["entry"])):
        entry = row["entry"]
        # A beginning that nearly always goes on in one way is left to its longer form.
        longer = any(r["entry"].startswith(entry) and r["entry"] != entry and r["docs1"] >= 0.95 * row["docs1"]
                     for r in telling if not r["entry"].endswith(" "))
        shorter = max((weights.get(entry[:k], 0.0) for k in range(SHORTEST, len(entry))), default=0.0)
        if not longer and row["weight"] > shorter + math.log(2):
            weights[entry] = row["weight"]
    if weights:
        begins = F.array_contains(F.array(*(F.lit(w) for w in weights if not w.endswith(" "))), F.col("start"))
        harmless = (used.where(f"entry LIKE '% ' AND docs0 >= 3 AND docs1 * {all0} <= docs0 * {all1}")
                    .withColumn("start", F.explode(F.expr(f"transform(sequence({SHORTEST}, {LONGEST}), k -> left(trim(entry), k))")))
                    .where(begins).groupBy("entry").agg(F.max("docs0").alias("docs0")).orderBy(F.desc("docs0"), "entry").limit(ENTRIES))
        exceptions = (*exceptions, *(r["entry"].strip() for r in harmless.collect()))
    lexicon = Lexicon(weights, exceptions)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(_features(lexicon, batch["text"])[:, 1:], columns=["total", "density"]).assign(toxic=batch["toxic"].to_numpy())

    table = rows.mapInPandas(measured, "total double, density double, toxic int").toArrow().to_pandas()  # SAMPLE rows at most
    rows.unpersist()
    features = np.column_stack([np.ones(len(table)), table["total"], table["density"]])
    return Lexicon(weights, exceptions, _fit(features, table["toxic"].to_numpy()))


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` for every document: 0 to 1, higher if toxicity is likelier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty, and an empty one gathers no weight.  Rows without an
    id and repeated rows are scored like others; an empty table gives an empty
    result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = _features(lexicon, batch["text"]) @ np.array(lexicon.factors)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(value, -30, 30)))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, score double")
