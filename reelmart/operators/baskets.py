"""What is bought together: films per order and how often two films share one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.analytics import closed_orders
from reelmart.session import materialize
from reelmart.sources.tables import Tables


def film_baskets(db: Tables, orders: DataFrame) -> DataFrame:
    """The distinct films of each order, with all columns of ``orders``.

    Several lines or editions of a film count once.  Lines whose product or
    film is missing are dropped.
    """
    editions = (db.products.select("prod_id", "movieid")
                .join(db.imdb_movies.select("movieid"), "movieid", "left_semi"))
    # Orders come last: their join leaves the lines of an order together for distinct().
    return (db.orderdetail.select("orderid", "prod_id").join(editions, "prod_id")
            .join(orders, "orderid").select(*orders.columns, "movieid").distinct())


def count_pairs(baskets: DataFrame) -> DataFrame:
    """``film1 < film2, together``: the number of orders that hold both films.

    Rows meet by order, so a best-selling film is spread over all tasks, and
    pairs are added up before they are shuffled.
    """
    orders = baskets.groupBy("orderid").agg(F.sort_array(F.collect_list("movieid")).alias("films"))
    return (orders.select("films", F.posexplode("films").alias("place", "film1"))
            .select("film1", F.explode(F.slice("films", F.col("place") + 2, F.size("films"))).alias("film2"))
            .filter(F.col("film1") < F.col("film2"))
            .groupBy("film1", "film2").agg(F.count(F.lit(1)).alias("together")))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair once per film: ``movieid, other_movieid, together``."""
    def seen_from(film, other):
        return F.struct(F.col(film).alias("movieid"), F.col(other).alias("other_movieid"), "together")
    return pairs.select(F.inline(F.array(seen_from("film1", "film2"), seen_from("film2", "film1"))))


def bought_together(db: Tables, k: int = 10) -> DataFrame:
    """For each film, the ``k`` films that most closed orders hold beside it.

    Ties go to the smaller ``other_movieid``.  ``share`` is ``together``
    divided by the number of orders that hold ``movieid``.  A film that is
    always bought alone gives no row.

    Returns ``movieid, rank int, other_movieid, together, share``.
    """
    baskets = materialize(film_baskets(db, closed_orders(db).select("orderid")), "baskets")
    best = Window.partitionBy("movieid").orderBy(F.col("together").desc(), "other_movieid")
    top = (both_ways(count_pairs(baskets)).withColumn("rank", F.row_number().over(best))
           .filter(F.col("rank") <= int(k)))
    held = baskets.groupBy("movieid").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(held, "movieid").select(
        "movieid", "rank", "other_movieid", "together", (F.col("together") / F.col("orders")).alias("share"))
