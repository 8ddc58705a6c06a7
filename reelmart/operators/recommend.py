"""Film recommendations learned from what customers bought.

The model has two tables.  ``films`` holds the chance that a customer buys a
film, and ``neighbours`` how much that chance rises for buyers of another
film.  Only a rise well beyond what chance explains is kept, so where tastes
don't differ the model recommends the best sellers.  All weights are whole
billionths: their sums don't depend on the order of addition, and equal input
gives equal recommendations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.operators.analytics import closed_orders
from reelmart.operators.baskets import both_ways, count_pairs, film_baskets
from reelmart.operators.sequence import number_rows
from reelmart.session import materialize
from reelmart.sources.sinks import write_table
from reelmart.sources.tables import Tables

BILLION = 1_000_000_000


@dataclass(frozen=True)
class FilmModel:
    """``films``: ``movieid, buyers, chance, place``; ``neighbours``: ``movieid, other_movieid, gain``."""

    films: DataFrame
    neighbours: DataFrame

    def save(self, path: str) -> None:
        write_table(self.films, f"{path}/films")
        write_table(self.neighbours, f"{path}/neighbours")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FilmModel":
        return FilmModel(spark.read.parquet(f"{path}/films"), spark.read.parquet(f"{path}/neighbours"))


def purchases(db: Tables) -> DataFrame:
    """``orderid, customerid, held_back, movieid``: the films of every closed order.

    The latest closed order of each customer with two or more is held back.
    """
    orders = closed_orders(db).select("orderid", "customerid", "orderdate")
    last = (orders.groupBy("customerid")
            .agg(F.max(F.struct("orderdate", "orderid")).alias("last"), F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") > 1).select(F.col("last.orderid").alias("orderid"), F.lit(True).alias("held_back")))
    marked = orders.drop("orderdate").join(last, "orderid", "left").fillna(False, ["held_back"])
    return film_baskets(db, marked)


def owned_films(bought: DataFrame) -> DataFrame:
    """The distinct films of each customer."""
    return bought.select("customerid", "movieid").distinct()


def learn_films(films: DataFrame, bought: DataFrame, seed: int, neighbours: int = 50) -> FilmModel:
    """Learn the model from purchases (``orderid, customerid, movieid``).

    ``films`` lists every film that may be recommended.  ``seed`` decides the
    order of films with equally many buyers.  Each film lends weight to at
    most ``neighbours`` others, those that gain most.
    """
    counts = bought.agg(F.count_distinct("customerid").alias("customers"), F.count_distinct("orderid").alias("orders")).first()
    buyers = owned_films(bought).groupBy("movieid").agg(F.count(F.lit(1)).alias("buyers"))
    known = films.select("movieid").join(buyers, "movieid", "left").fillna(0, ["buyers"]).withColumn(
        "chance", F.floor(F.col("buyers") * BILLION / F.lit(max(1, counts["customers"]))))
    placed = number_rows(known, [F.col("buyers").desc(), F.xxhash64(F.lit(int(seed)), "movieid"), F.col("movieid")], "place")

    held = bought.groupBy("movieid").agg(F.count(F.lit(1)).alias("orders"))
    # Pairs in one or two orders are never beyond chance, and they are most of all pairs.
    pairs = (both_ways(count_pairs(bought).filter(F.col("together") > 2)).join(held, "movieid")
             .join(held.select(F.col("movieid").alias("other_movieid"), F.col("orders").alias("other_orders")), "other_movieid"))
    by_chance = F.col("orders") * F.col("other_orders") / F.lit(max(1, counts["orders"]))
    # Three standard deviations, and two orders more for films that are rarely bought.
    beyond = F.col("together") - by_chance - 3 * F.sqrt(by_chance) - 2
    most = Window.partitionBy("movieid").orderBy(F.col("gain").desc(), "other_movieid")
    gains = (pairs.withColumn("gain", F.floor(beyond * BILLION / F.col("orders"))).filter(F.col("gain") > 0)
             .withColumn("nth", F.row_number().over(most)).filter(F.col("nth") <= int(neighbours))
             .select("movieid", "other_movieid", "gain"))
    return FilmModel(placed, gains)


def best_sellers(model: FilmModel, customers: DataFrame, k: int) -> DataFrame:
    """``customerid, movieid, chance, place``: the ``k`` best sellers that each customer lacks.

    ``customers`` has ``customerid`` and the array ``owned``.  Someone with ``n``
    films lacks ``k`` of the first ``k + n`` places, so no customer is compared
    with the whole catalogue, and only those places are sent to the customers.
    """
    most = customers.agg(F.max(F.size("owned"))).first()[0] or 0
    films = model.films.filter(F.col("place") <= most + int(k)).select("place", "movieid", "chance")
    places = F.explode(F.sequence(F.lit(1).cast("bigint"), F.size("owned") + F.lit(int(k)).cast("bigint")))
    first = Window.partitionBy("customerid").orderBy("place")
    return (customers.select("customerid", "owned", places.alias("place")).join(F.broadcast(films), "place")
            .filter(~F.array_contains("owned", F.col("movieid"))).select("customerid", "movieid", "chance", "place")
            .withColumn("nth", F.row_number().over(first)).filter(F.col("nth") <= int(k)).drop("nth"))


def recommend(model: FilmModel, owned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the highest score among those that each customer lacks.

    ``owned`` lists each customer's films once (``customerid, movieid``).  The
    score is the film's chance plus the mean gain from the customer's films.
    Customers get fewer films only when they own nearly all.

    Returns ``customerid, rank int, movieid, score double``.
    """
    customers = materialize(owned.groupBy("customerid").agg(F.collect_list("movieid").alias("owned")), "owned_by_customer")
    others = model.films.select(F.col("movieid").alias("other_movieid"), "chance", "place")
    gained = (owned.join(model.neighbours.join(others, "other_movieid"), "movieid")
              .select("customerid", F.col("other_movieid").alias("movieid"), "chance", "place", "gain"))
    candidates = (gained.unionByName(best_sellers(model, customers, k).withColumn("gain", F.lit(0).cast("bigint")))
                  .groupBy("customerid", "movieid", "chance", "place").agg(F.sum("gain").alias("gain")))
    score = (F.col("chance") + F.col("gain") / F.size("owned")) / BILLION
    best = Window.partitionBy("customerid").orderBy(F.col("score").desc(), "place")
    return (candidates.join(customers, "customerid").filter(~F.array_contains("owned", F.col("movieid")))
            .withColumn("score", score).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= int(k))
            .select("customerid", "rank", "movieid", "score"))


def hit_shares(recommended: DataFrame, popular: DataFrame, held_back: DataFrame) -> DataFrame:
    """How many customers find a recommended film in the order held back, beside the best sellers' share.

    Returns one row: ``customers, hits, best_seller_hits, hit_share, best_seller_hit_share``.
    """
    def hit(films, name):
        return (films.select("customerid", "movieid").join(held_back, ["customerid", "movieid"], "left_semi")
                .select("customerid").distinct().withColumn(name, F.lit(1)))
    judged = (held_back.select("customerid").distinct()
              .join(hit(recommended, "hit"), "customerid", "left").join(hit(popular, "popular_hit"), "customerid", "left"))
    totals = judged.agg(F.count(F.lit(1)).alias("customers"), F.count("hit").alias("hits"),
                        F.count("popular_hit").alias("best_seller_hits"))
    return totals.select("*", F.try_divide("hits", "customers").alias("hit_share"),
                         F.try_divide("best_seller_hits", "customers").alias("best_seller_hit_share"))


def recommend_films(db: Tables, out: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Learn from all purchases but those held back, recommend, and judge on the latter.

    Writes the model to ``out/model`` (see :meth:`FilmModel.load`), the
    recommendations to ``out/recommended`` and their hit share, beside that
    of recommending best sellers, to ``out/quality``.
    """
    spark = db.shop_orders.sparkSession
    bought = materialize(purchases(db), "purchases")
    learned = bought.filter(~F.col("held_back"))
    learn_films(db.imdb_movies, learned, seed).save(f"{out}/model")
    model = FilmModel.load(spark, f"{out}/model")
    owned = materialize(owned_films(learned), "owned_films")
    write_table(recommend(model, owned, k), f"{out}/recommended")
    recommended = spark.read.parquet(f"{out}/recommended")
    popular = recommend(FilmModel(model.films, model.neighbours.limit(0)), owned, k)
    write_table(hit_shares(recommended, popular, owned_films(bought.filter("held_back"))), f"{out}/quality")
    return recommended
