"""Exact links between similar vectors by dual traversal of cover trees.

On the unit sphere a cosine threshold is a distance threshold.  A cover tree
nests levels of balls with halving radii.  The top of the tree, fitted on a
bounded sample, deals all vectors into cells; each cell's blocks carry their own
subtrees.  Two nodes are searched together only if their centres are no farther
apart than both covering radii and the threshold distance allow, so no linked
pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.components import connected_components
from reelmart.session import materialize

#: Vectors in the sample that the top of the tree is fitted on, and cells at most.
SAMPLE, CELLS = 4096, 256
#: Vectors in a block, about, and in a node that is not divided further.
BLOCK, LEAF = 4096, 512
#: Allowance for rounding where distances decide what is compared.
SLACK = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def _cover(points: np.ndarray, radius: float, most: int) -> np.ndarray | None:
    """The nearest of a few centres for each point, all within ``radius``; None if it takes more than ``most``."""
    nearest, owner, centres = np.full(len(points), np.inf), np.zeros(len(points), int), 0
    while nearest.max(initial=0.0) > radius:
        if centres == most:
            return None
        distance = _distances(points, points[nearest.argmax()][None])[:, 0]
        closer = distance < nearest
        nearest[closer], owner[closer] = distance[closer], centres
        centres += 1
    return owner


class _Node:
    """A ball around ``centre`` that covers ``members``, and the smaller balls in it."""

    def __init__(self, points: np.ndarray, members: np.ndarray, radius: float = 1.0):
        own = points[members]
        self.members, self.children = members, []
        mean = own.mean(axis=0)
        self.centre = own[(own @ mean).argmax()]
        self.radius = float(_distances(own, self.centre[None]).max())
        while len(members) > LEAF and radius > 0.05:
            owner = _cover(own, radius, len(members) // 64)
            if owner is None:  # no smaller balls hold many of these points
                break
            if owner.max() > 0:
                self.children = [_Node(points, members[owner == k], radius / 2) for k in range(owner.max() + 1) if (owner == k).any()]
                break
            radius /= 2


def _pairs(a: _Node, b: _Node, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Members of nodes that may be within ``reach`` of each other."""
    if _distances(a.centre[None], b.centre[None])[0, 0] > a.radius + b.radius + reach + SLACK:
        return
    if a is b and a.children:
        for i, x in enumerate(a.children):
            for y in a.children[i:]:
                yield from _pairs(x, y, reach)
    elif a.children and (a.radius >= b.radius or not b.children):
        for x in a.children:
            yield from _pairs(x, b, reach)
    elif b.children:
        for y in b.children:
            yield from _pairs(a, y, reach)
    else:
        for i in range(0, len(a.members), 1024):
            for j in range(i if a is b else 0, len(b.members), 1024):
                yield a.members[i:i + 1024], b.members[j:j + 1024]


def _least_reachable(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through links of this matrix."""
    none = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns[None], none).min(axis=1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], none).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _compare(threshold: float, kind: str):
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))

    def run(blocks: pd.DataFrame) -> pd.DataFrame:
        sides = [(np.asarray(r.ids), np.asarray(r.copies), _unit(np.frombuffer(r.vectors, kind).reshape(len(r.ids), -1)))
                 for r in blocks.itertuples()]
        trees = [_Node(points, np.arange(len(points))) for _, _, points in sides]
        (ids, copies, points), (ids2, copies2, points2) = sides[0], sides[-1]
        out = []
        rough = [p.astype(np.float32) for p in (points, points2)]
        for rows, columns in _pairs(trees[0], trees[-1], reach):
            if (rough[0][rows] @ rough[1][columns].T).max() < threshold - 1e-4:
                continue
            linked = points[rows] @ points2[columns].T >= threshold
            mirrored = len(sides) == 1 and rows[0] == columns[0] and len(rows) == len(columns)
            if mirrored:
                np.fill_diagonal(linked, False)
            on, on2 = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if on.size:
                some = linked[np.ix_(on, on2)]
                low, low2 = _least_reachable(some, ids[rows[on]], ids2[columns[on2]])
                out.append((ids[rows[on]], some @ copies2[columns[on2]], low))
                if not mirrored:
                    out.append((ids2[columns[on2]], copies[rows[on]] @ some, low2))
        if not out:
            return pd.DataFrame({"vec": [], "links": [], "low": []}, dtype="int64")
        return pd.DataFrame(dict(zip(("vec", "links", "low"), map(np.concatenate, zip(*out, strict=True)), strict=True))
                            ).groupby(["vec", "low"], as_index=False)["links"].sum()[["vec", "links", "low"]]

    return run


def _assign(centres: np.ndarray, kind: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                distance = _distances(_unit(np.stack(batch["vector"].to_list())), centres)
                yield pd.DataFrame({"vec": batch["vec"], "copies": batch["copies"], "cell": distance.argmin(axis=1), "far": distance.min(axis=1),
                                    "vector": [np.asarray(v, kind).tobytes() for v in batch["vector"]]})

    return run


def _packed(blocks: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"cell": blocks["cell"][:1], "block": blocks["block"][:1], "ids": [blocks["vec"].to_numpy()],
                         "copies": [blocks["copies"].to_numpy()], "vectors": [b"".join(blocks["vector"])]})


def _links(distinct: DataFrame, threshold: float, kind: str) -> DataFrame:
    """``vec, links, low``: how many vectors each is linked with, by what it was compared with."""
    spark = distinct.sparkSession
    sample = distinct.select("vec", "vector").orderBy(F.xxhash64("vec")).limit(SAMPLE).toArrow().to_pandas()
    points, radius, owner = _unit(np.stack(sample["vector"].to_list())), 2.0, np.zeros(len(sample), int)
    most = min(CELLS, 1 + 4 * distinct.count() // BLOCK)
    while radius > 0.05 and (finer := _cover(points, radius / 2, most)) is not None:
        owner, radius = finer, radius / 2
    centres = np.stack([points[np.flatnonzero(owner == k)[0]] for k in np.unique(owner)])
    dealt = materialize(distinct.mapInPandas(_assign(centres, kind), "vec long, copies long, cell long, far double, vector binary"), "vectors")
    cells = dealt.groupBy("cell").agg(F.max("far").alias("far"), F.ceil(F.count("*") / BLOCK).alias("blocks")).toArrow().to_pandas()  # CELLS rows at most
    apart = _distances(centres[cells["cell"]], centres[cells["cell"]])
    far, number, size = cells["far"].to_numpy(), cells["cell"].tolist(), cells["blocks"].tolist()
    near = [(number[i], number[j]) for i, j in np.argwhere(apart <= far[:, None] + far[None] + math.sqrt(2 - 2 * threshold) + SLACK) if i <= j]
    sizes = F.broadcast(spark.createDataFrame(list(zip(number, size, strict=True)), "cell long, blocks long"))
    blocks = materialize(dealt.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("vec"), "blocks"))
                         .groupBy("cell", "block").applyInPandas(_packed, "cell long, block long, ids array<long>, copies array<long>, vectors binary"), "vectors")
    names = blocks.select("cell", "block")
    pairs = (spark.createDataFrame(near, "cell long, cell2 long").join(names, "cell")
             .join(names.select(F.col("cell").alias("cell2"), F.col("block").alias("block2")), "cell2")
             .where("cell != cell2 OR block <= block2").withColumn("pair", F.struct("cell", "block", "cell2", "block2")))
    members = pairs.select("pair", F.explode(F.array_distinct(F.array(
        F.struct("cell", "block"), F.struct(F.col("cell2").alias("cell"), F.col("block2").alias("block"))))).alias("at"))
    return (members.select("pair", "at.*").join(blocks, ["cell", "block"]).groupBy("pair")
            .applyInPandas(_compare(threshold, kind), "vec long, links long, low long"))


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``: one row per vector.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored.  Returns ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (the vector is that one).

    Equal vectors are compared once.  A vector that is null, zero, empty or has
    a null or non-finite component is linked with nothing, and so are vectors of
    different lengths.  A row without an id is kept and has no component;
    repeated rows link with each other.  An empty table gives an empty result.
    """
    kind = "<f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "<f8"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    usable = F.expr("vec_id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x != 0)"
                    " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = materialize(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "vectors")
    found = None
    for (length,) in distinct.select(F.size("vector")).distinct().collect():  # the lengths in use, usually one
        links = _links(distinct.where(F.size("vector") == length), threshold, kind)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found, "vectors")
    totals = found.groupBy("vec").agg(F.sum("links").alias("links"))
    named = connected_components(found.select("vec", "low"))
    classes = (distinct.join(totals, "vec", "left").join(named, F.col("vec") == F.col("node"), "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id")))
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
