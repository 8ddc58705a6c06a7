"""Quality of documents by their perplexity under a model of trusted text.

The model is an interpolated modified Kneser-Ney model of character n-grams.
Every n-gram of the documents is joined with the trusted counts, sharded by
n-gram, which gives its probability; a document's perplexity follows from its
n-grams' probabilities.  Documents that the model finds more surprising than
nearly all trusted documents of the same language are rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import in_parts
from reelmart.session import materialize

#: Characters in an n-gram.
ORDER = 5
#: Bits for a character: letters up to U+07FF keep their own value, others share 2,048.
BITS = 12
#: N-grams whose probabilities are sent to the documents at once, which bounds
#: what is sent.  More n-grams take further passes.
GRAMS_A_PASS = 4_000_000
#: Ids of trusted documents sent to the documents at once, so that no text has to
#: move to its label.  More ids take further passes.
IDS_A_PASS = 500_000
#: Average characters added to each text, so that very short ones stay near the average.
PRIOR = 50


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's n-grams, one per character, as numbers, and where each text's begin."""
    raw = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    start = np.zeros(ORDER - 1, np.uint32)
    chars = np.concatenate([x for r in raw for x in (start, r)]).astype(np.int64)
    chars = np.where(chars < 2048, chars, 2048 + chars % 2048)
    grams = chars[ORDER - 1:].copy()
    for k in range(1, ORDER):
        grams |= chars[ORDER - 1 - k:len(chars) - k] << (BITS * k)
    lengths = np.array([len(r) for r in raw])
    inside = np.ones(len(grams), bool)
    gaps = np.cumsum(lengths + ORDER - 1)[:-1] - (ORDER - 1)
    inside[(gaps[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return grams[inside], np.concatenate(([0], np.cumsum(lengths)))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in in_parts(texts):
            grams, n = np.unique(_grams(texts[a:b])[0], return_counts=True)
            yield pd.DataFrame({"gram": grams, "n": n})


def _levels(grams: np.ndarray, n: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sorted n-grams and their counts by length, from 2 to ORDER.

    Shorter n-grams count the different characters before them, not their
    occurrences.
    """
    order = np.argsort(grams)
    levels = {ORDER: (grams[order], n[order])}
    for length in range(ORDER - 1, 1, -1):
        levels[length] = np.unique(levels[length + 1][0] & ((1 << BITS * length) - 1), return_counts=True)
    return levels


def _rare(counts: pd.DataFrame) -> pd.DataFrame:
    """How many n-grams of each length in a shard have counts of one to four."""
    return pd.DataFrame([(length, *((n == k).sum() for k in (1, 2, 3, 4)))
                         for length, (_, n) in _levels(counts["gram"].to_numpy(), counts["n"].to_numpy()).items()],
                        columns=["length", "n1", "n2", "n3", "n4"])


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of none, one, two, and three or more."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(min(k, max(0.1, k - (k + 1) * y * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def _probabilities(single: np.ndarray, discounts: dict[int, np.ndarray]):
    """Joins a shard's distinct n-grams with its trusted counts."""
    def run(grams: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        wanted = grams["gram"].to_numpy()
        p = single[wanted & ((1 << BITS) - 1)]
        if len(counts):
            for length, (known, n) in sorted(_levels(counts["gram"].to_numpy(), counts["n"].to_numpy()).items()):
                taken = discounts[length][np.minimum(n, 3)]
                contexts, first = np.unique(known >> BITS, return_index=True)
                total, spare = np.add.reduceat(n, first), np.add.reduceat(taken, first)
                tail = wanted & ((1 << BITS * length) - 1)
                at = np.minimum(np.searchsorted(known, tail), len(known) - 1)
                own = np.where(known[at] == tail, n[at] - taken[at], 0.0)
                context = np.minimum(np.searchsorted(contexts, tail >> BITS), len(contexts) - 1)
                p = np.where(contexts[context] == tail >> BITS, (own + spare[context] * p) / total[context], p)
        return pd.DataFrame({"gram": wanted, "logp": np.log(p)})

    return run


def gram_probabilities(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram, logp`` of each distinct ``gram``: how likely its last character follows the others.

    ``counts`` holds ``gram, n`` of the trusted text.  N-grams and counts are
    sharded by the last character but one: all that an n-gram's probability
    depends on shares it, except how often the last character itself occurs.
    """
    shard = F.shiftright("gram", BITS).bitwiseAND((1 << BITS) - 1)
    grams, counts = grams.withColumn("shard", shard), counts.withColumn("shard", shard)
    rare = counts.groupBy("shard").applyInPandas(_rare, "length long, n1 long, n2 long, n3 long, n4 long")
    discounts = {r[0]: _discounts(*r[1:]) for r in rare.groupBy("length").agg(*(F.sum(f"n{k}") for k in (1, 2, 3, 4))).collect()}
    last = F.col("gram").bitwiseAND((1 << BITS) - 1)
    single = np.ones(1 << BITS)
    for char, before in counts.select(last.alias("last"), "shard").distinct().groupBy("last").count().collect():  # 2**BITS rows at most
        single[char] += before
    run = _probabilities(single / single.sum(), discounts)
    return grams.groupBy("shard").cogroup(counts.groupBy("shard")).applyInPandas(run, "gram long, logp double")


def _summed(shard):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, logp = shard.value
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in in_parts(texts):
                grams, at = _grams(texts[a:b])
                where = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                total = np.concatenate(([0.0], np.cumsum(np.where(known[where] == grams, logp[where], 0.0))))
                yield batch.iloc[a:b].drop(columns="text").assign(logp=total[at[1:]] - total[at[:-1]], chars=np.diff(at))

    return run


def _count_grams(texts: DataFrame) -> DataFrame:
    return texts.select("text").mapInPandas(_counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def trusted_counts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``gram, n`` over the texts of all documents whose ``doc_id`` is in ``ids``, which holds each once."""
    passes = max(1, math.ceil(ids.count() / IDS_A_PASS * 1.05))
    parts = []
    for k in range(passes):
        sent = F.broadcast(ids.where(F.pmod(F.xxhash64("doc_id", F.lit(passes)), F.lit(passes)) == k))
        parts.append(materialize(_count_grams(docs.join(sent, "doc_id", "left_semi")), "quality"))
    if passes == 1:
        return parts[0]
    return materialize(reduce(DataFrame.union, parts).groupBy("gram").agg(F.sum("n").alias("n")), "quality")


def perplexities(docs: DataFrame, counts: DataFrame, row: str | None = None) -> DataFrame:
    """``row, doc_id, lang, logp, chars`` of each document under the model of the trusted ``counts``.

    ``row`` names a column that numbers the rows of ``docs``; without one they are numbered here.
    """
    spark = docs.sparkSession
    rows = docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    grams = materialize(rows.select("text").mapInPandas(_counted, "gram long, n long").select("gram").distinct(), "quality")
    scored = materialize(gram_probabilities(grams, counts), "quality")
    passes = max(1, math.ceil(scored.count() / GRAMS_A_PASS * 1.05))
    if passes > 1 and not row:  # written, so that a row has the same number in every pass
        rows = materialize(rows, "quality")
    found = None
    for k in range(passes):
        shard = scored.where(F.pmod(F.xxhash64("gram"), F.lit(passes)) == k).toArrow()
        known, logp = shard["gram"].to_numpy(), shard["logp"].to_numpy()
        order = np.argsort(known)
        sent = spark.sparkContext.broadcast((known[order], logp[order]))
        part = rows.mapInPandas(_summed(sent), "row long, doc_id long, lang string, logp double, chars long") if len(shard) else rows.select(
            "row", "doc_id", "lang", F.lit(0.0).alias("logp"), F.lit(0).cast("long").alias("chars"))
        found = part if found is None else found.union(part)
    if passes > 1:
        found = found.groupBy("row", "doc_id", "lang").agg(F.sum("logp").alias("logp"), F.max("chars").alias("chars"))
    return found


def judge_quality(docs: DataFrame, labels: DataFrame, kept: float = 0.998, row: str | None = None) -> DataFrame:
    """Judge every document: ``doc_id, lang, perplexity, accepted``.

    ``docs`` needs ``doc_id, text`` and ``lang``, ``labels`` needs ``doc_id`` and
    ``quality``; other columns are ignored.  Texts of quality 1 are trusted: three
    quarters, chosen by the hashes of their ids, train the model; all others
    show how it finds texts it has not seen.  A document is accepted if its perplexity is
    no higher than that of the share ``kept`` of trusted documents of its language, or of
    all if its language has none.

    A null or empty text has the average perplexity and is rejected.  A null
    language is a language of its own.  Without trusted texts all documents with
    text are accepted.  Every row is judged alone, also if its id is null or
    repeated; an empty table gives an empty result.  ``row`` may name a column of
    ``docs`` that numbers its rows, in a written table; it is returned as well.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scored = materialize(perplexities(docs, trusted_counts(docs, good.where(~aside)), row), "quality")
    marked = scored.where("chars > 0").join(good.where(aside), "doc_id", "left_semi")
    average = marked.agg(F.sum("logp") / F.sum("chars")).first()[0]
    value = -(F.col("logp") + PRIOR * F.lit(average or 0.0)) / (F.col("chars") + PRIOR)
    limit = F.percentile_approx(value, kept, 10000).alias("limit")
    by_language = marked.groupBy(F.coalesce("lang", F.lit("")).alias("language")).agg(limit)
    overall = marked.agg(limit).first()[0]
    within = value <= F.coalesce("limit", F.lit(math.inf if overall is None else overall))
    return (scored.join(by_language, F.coalesce("lang", F.lit("")) == F.col("language"), "left")
            .select(*([F.col("row").alias(row)] if row else []), "doc_id", "lang", F.exp(value).alias("perplexity"), (within & (F.col("chars") > 0)).alias("accepted")))
