"""Near-duplicate documents by MinHash with tensored tables.

Two small collections of partial keys are computed per document; every pair of
one partial key from each makes a table key.  ``n`` partial keys a side thus
serve ``n * n`` tables, so hashing costs about the square root of what separate
tables would.  Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.components import connected_components
from reelmart.llm.words import distinct, hashed_words, in_parts, mix, shingles
from reelmart.session import materialize

#: MinHashes in a partial key.
ROWS = 3
#: Ways to choose the member that the others in a table key are compared with.
LEADERS = 4
#: 64-bit words in a document's bitmap of shingles.
BITMAP = 16
#: Probability, at most, that a pair just at the threshold meets in no table.
MISS = 2e-3


def partial_keys(threshold: float) -> int:
    """Partial keys a side that keep the chance of a missed link below ``MISS``."""
    return max(2, math.ceil(math.log(MISS / 2) / math.log(1 - min(threshold, 0.999) ** ROWS)))


def _sets(texts: list, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for a, b in in_parts(texts):
        yield (a, b, *distinct(*shingles(*hashed_words(texts[a:b]), size)))


def _signatures(size: int, sides: int):
    factors = mix(np.arange(1, 2 * sides * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b, values, at in _sets(texts, size):
                count, full = np.diff(at), np.flatnonzero(np.diff(at))
                sums = np.zeros((2, b - a), np.uint64)
                keys = np.zeros((b - a, 2 * sides), np.uint64)
                if full.size:
                    sums[0, full] = np.add.reduceat(values, at[full])
                    sums[1, full] = np.add.reduceat(mix(values), at[full])
                    for i, f in enumerate(factors):
                        least = np.minimum.reduceat(values * f, at[full])
                        keys[full, i // ROWS] = mix(keys[full, i // ROWS] + least)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].array, "n_shingles": count.astype(np.int64),
                    "s1": sums[0].view(np.int64), "s2": sums[1].view(np.int64), "keys": list(keys.view(np.int64))})

    return run


def _bitmap(shingles_: np.ndarray) -> np.ndarray:
    seen = np.zeros(64 * BITMAP, bool)
    seen[shingles_ % np.uint64(64 * BITMAP)] = True
    return np.packbits(seen).view(np.int64)


def _unlike(x: str, y: str) -> str:
    """SQL for the bits in which two bitmaps differ: so many shingles are in one set only, at least."""
    return "(" + " + ".join(f"bit_count({x}{i} ^ {y}{i})" for i in range(BITMAP)) + ")"


def _first_equal(x: str, y: str, numbers: range) -> str:
    """SQL for the first of the numbered columns that is equal on both sides."""
    return "(CASE " + " ".join(f"WHEN {x}{i} = {y}{i} THEN {i}" for i in numbers) + " END)"


def _with_component(rows: DataFrame, found: DataFrame, doc: str, name: str) -> DataFrame:
    known = found.select(F.col("node").alias(doc), F.col("component").alias(name))
    return rows.join(known, doc, "left").withColumn(name, F.coalesce(name, doc))


def _full_sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b, values, at in _sets(texts, size):
                sets = [values[i:j] for i, j in zip(at[:-1], at[1:], strict=True)]
                yield pd.DataFrame({"doc": batch["doc"].iloc[a:b].array, "shingles": [s.tobytes() for s in sets],
                                    "bits": [_bitmap(s) for s in sets]})

    return run


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc, shingles_ in zip(batch["doc"], batch["shingles"], strict=True):
            yield pd.DataFrame({"shingle": np.frombuffer(shingles_, np.int64), "doc": doc})


def _linked(percent: int):
    @F.pandas_udf("boolean")
    def check(x: pd.Series, y: pd.Series) -> pd.Series:
        out = np.zeros(len(x), bool)
        for i, (a, b) in enumerate(zip(x, y, strict=True)):
            both = np.sort(np.frombuffer(a + b, np.uint64))
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            out[i] = 100 * common >= percent * (len(both) - common)
        return pd.Series(out)

    return check


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike: one row per document.

    ``docs`` needs ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored.  Two documents are linked when their sets of distinct shingles of
    ``size`` words have at least ``percent`` hundredths of their union in common.
    Returns ``doc_id, n_shingles, component_id`` (the smallest id reachable by
    links) and ``kept`` (the document is that one).

    Documents with equal sets count as one and are never paired with each other.
    Every table key's members are compared with one of them, chosen in a few ways by
    key, and then with the one most like the others.  Only members that are still
    in different components are compared among each other, unless the shingles
    known to be in one set only rule out a link; no link is lost by that.

    A text that is null or has no words is linked with nothing.  A row without
    an id is kept and has no component.  Repeated rows give repeated results.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sides = partial_keys(percent / 100)
    signed = materialize(docs.mapInPandas(
        _signatures(size, sides), "doc_id long, n_shingles long, s1 long, s2 long, keys array<long>"), "near_duplicates")
    same = ["n_shingles", "s1", "s2"]
    classes = materialize(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same)
                          .agg(F.min_by("keys", "doc_id").alias("keys"), F.min("doc_id").alias("doc")), "near_duplicates")
    # A table key can only be shared where both of its parts are.
    parts = classes.select("doc", F.col("n_shingles").alias("n"), F.posexplode("keys").alias("side", "part"))
    common = parts.groupBy("side", "part").agg(F.count("*").alias("docs")).where("docs > 1").drop("docs")
    known = materialize(parts.join(common, ["side", "part"]).groupBy("doc", "n")
                        .agg(F.collect_list(F.struct("side", "part")).alias("parts")), "near_duplicates")
    entries = (known.withColumn("x", F.explode(F.filter("parts", lambda p: p["side"] < sides)))
               .withColumn("y", F.explode(F.filter("parts", lambda p: p["side"] >= sides)))
               .withColumn("table", F.col("x.side") * sides + F.col("y.side") - sides)
               .select("table", F.xxhash64("table", "x.part", "y.part").alias("key"), "doc", "n"))
    leader = F.min_by("doc", F.xxhash64(F.pmod("key", F.lit(LEADERS)), "doc"))
    shared = entries.groupBy("key").agg(leader.alias("first"), F.count("*").alias("members")).where("members > 1")
    members = materialize(entries.join(shared.drop("members"), "key"), "near_duplicates")

    texts = docs.withColumnRenamed("doc_id", "doc").join(members.select("doc").distinct(), "doc", "left_semi")
    sets = materialize(texts.mapInPandas(_full_sets(size), "doc long, shingles binary, bits array<long>").dropDuplicates(["doc"]),
                       "near_duplicates")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y"))
        return (pairs.join(left, "a").join(right, "b").where(_linked(percent)("x", "y")).select("a", "b"))

    star = members.where("doc != first").select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct()
    links = materialize(confirmed(star), "near_duplicates")
    found = connected_components(links)
    named = _with_component(members.drop("first"), found, "doc", "c")
    split = named.groupBy("key").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo != hi").select("key")
    open_keys = materialize(named.join(split, "key"), "near_duplicates")
    # Shingles that no other open document has cannot be common to a pair.
    open_sets = sets.join(open_keys.select("doc").distinct(), "doc", "left_semi")
    own = (open_sets.mapInPandas(_listed, "shingle long, doc long")
           .groupBy("shingle").agg(F.min("doc").alias("doc"), F.count("*").alias("docs")).where("docs = 1")
           .groupBy("doc").agg(F.count("*").alias("own")))
    open_docs = materialize(open_sets.join(own, "doc", "left").join(classes.select("doc", "keys"), "doc").select(
        "doc", "bits", "keys", F.coalesce("own", F.lit(0)).alias("own")), "near_duplicates")

    # The member with the fewest shingles of its own is the one most like the others.
    centres = materialize(open_keys.join(open_docs.select("doc", "own"), "doc").groupBy("key")
                          .agg(F.min(F.struct("own", "doc", "c")).alias("m"))
                          .select("key", F.col("m.doc").alias("centre"), F.col("m.c").alias("home")), "near_duplicates")
    star = (open_keys.join(centres, "key").where("c != home")
            .select(F.greatest("doc", "centre").alias("a"), F.least("doc", "centre").alias("b")).distinct())
    links = materialize(links.union(confirmed(star)), "near_duplicates")
    found = connected_components(links)

    # What is still apart is compared once, in the first table where a pair meets.
    homes = _with_component(centres.drop("home"), found, "centre", "home")
    placed = _with_component(open_keys.drop("c"), found, "doc", "c").join(homes, "key").join(open_docs, "doc")
    columns = [("bits", "b", BITMAP), ("keys", "k", 2 * sides)]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("key", *(F.col(c).alias(f"{name}_{c}") for c in ("table", "doc", "n", "c", "own", "home")),
                           *(F.col(c)[i].alias(f"{name}_{short}{i}") for c, short, many in columns for i in range(many)))

    apart = F.expr(
        "x_c != y_c AND (x_c < y_c OR y_c = y_home)"
        f" AND {100 + percent} * least(x_n - x_own, y_n - y_own) >= {percent} * (x_n + y_n)"
        f" AND {_first_equal('x_k', 'y_k', range(sides))} = x_table DIV {sides}"
        f" AND {_first_equal('x_k', 'y_k', range(sides, 2 * sides))} = {sides} + x_table % {sides}"
        f" AND {100 - percent} * (x_n + y_n) >= {100 + percent} * {_unlike('x_b', 'y_b')}")
    x, y = side(placed.where("c != home"), "x"), side(placed, "y")
    rest = (x.join(y, (x["key"] == y["key"]) & apart)
            .select(F.greatest("x_doc", "y_doc").alias("a"), F.least("x_doc", "y_doc").alias("b")).distinct())
    found = connected_components(links.union(confirmed(rest)))

    grouped = classes.join(found, classes["doc"] == found["node"], "left").select(
        *same, F.coalesce("component", "doc").alias("component_id"))
    return signed.drop("keys").join(grouped, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
