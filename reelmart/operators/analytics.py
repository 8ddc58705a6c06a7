"""Sales and cast rankings, counts and column profiles.

All rankings aggregate first (partial aggregation runs map-side, so a hot
product or actor costs one row per task, not one row per sale) and only
then rank or join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.expressions import WIDE_MONEY_TYPE, first_year, month_bounds, month_text
from reelmart.session import materialize
from reelmart.sources.tables import Tables

DEFAULT_STATUSES = (None, "Shipped", "Paid", "Processed")


def closed_orders(db: Tables) -> DataFrame:
    """Orders that are sales (non-NULL status); NULL status marks an open cart."""
    return db.shop_orders.filter(F.col("status").isNotNull())


def top_sales(db: Tables, year1: int, year2: int) -> DataFrame:
    """The best-selling film of each order year in ``[min(y1,y2), max(y1,y2)]``.

    Units are summed per film over all its products and over closed orders
    only.  Ties are kept.  The year range becomes a date range on
    ``orderdate`` so that it reaches the Parquet scan.  ``rank() == 1`` is
    planned with a partial window-group limit before the shuffle, so each
    task sends only its best films per year, and the sales are computed
    once.

    Returns ``year int, movieid bigint, film string, sales bigint``.
    """
    lo, hi = sorted((int(year1), int(year2)))
    orders = (closed_orders(db)
              .filter((F.col("orderdate") >= F.lit(f"{lo:04d}-01-01").cast("date"))
                      & (F.col("orderdate") < F.lit(f"{hi + 1:04d}-01-01").cast("date")))
              .select("orderid", F.year("orderdate").alias("year")))
    per_product = (db.orderdetail.select("orderid", "prod_id", "quantity")
                   .join(orders, "orderid")
                   .groupBy("year", "prod_id").agg(F.sum("quantity").alias("units")))
    per_film = (per_product.join(db.products.select("prod_id", "movieid"), "prod_id")
                .groupBy("year", "movieid").agg(F.sum("units").alias("sales")))
    per_film = per_film.join(db.imdb_movies.select("movieid", F.col("movietitle").alias("film")),
                             "movieid")
    best = Window.partitionBy("year").orderBy(F.col("sales").desc())
    return (per_film.withColumn("_rank", F.rank().over(best)).filter(F.col("_rank") == 1)
            .select(F.col("year").cast("int"), "movieid", "film",
                    F.col("sales").cast("bigint")))


def _actor_genre_films(db: Tables, genre: str) -> DataFrame:
    films = (db.imdb_movies
             .join(db.imdb_moviegenres.filter(F.col("genre") == genre).select("movieid"),
                   "movieid", "left_semi")
             .select("movieid", F.col("movietitle").alias("film"),
                     first_year("year").alias("start_year")))
    acting = (db.imdb_credits.filter(F.col("role") == "actor")
              .select(F.col("personid").alias("actorid"), "movieid").distinct())
    actors = db.imdb_people.select(F.col("personid").alias("actorid"), F.col("name").alias("actor"))
    return acting.join(films, "movieid").join(actors, "actorid")


def top_actors(db: Tables, genre: str, min_films: int = 5) -> DataFrame:
    """Actors with at least ``min_films`` films of a genre, their debut film(s) and its directors.

    ``num`` counts the actor's distinct films of the genre; ``debut`` is
    the smallest first year among them (NULL years ignored).  One row per
    actor x debut film x director; a debut film without a director gives no
    row.  The actor-film rows of the genre feed both the per-actor counts
    and the join back, so they are written once.

    Returns ``actorid, actor, num int, debut smallint, movieid, film, directorid, director``.
    """
    af = materialize(_actor_genre_films(db, genre), "actor_genre_films")
    stats = (af.groupBy("actorid")
             .agg(F.count(F.lit(1)).alias("num"), F.min("start_year").alias("debut"))
             .filter(F.col("num") >= int(min_films)))
    debut_films = (af.join(stats, "actorid")
                   .filter(F.col("start_year") == F.col("debut")))
    directing = (db.imdb_credits.filter(F.col("role") == "director")
                 .select(F.col("personid").alias("directorid"), "movieid").distinct()
                 .join(db.imdb_people.select(F.col("personid").alias("directorid"),
                                             F.col("name").alias("director")), "directorid"))
    return (debut_films.join(directing, "movieid")
            .select("actorid", "actor", F.col("num").cast("int"),
                    F.col("debut").cast("smallint"), "movieid", "film",
                    "directorid", "director"))


def top_actors_page(db: Tables, genre: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`top_actors` by ``num`` descending, with the film's year text.

    The ordered limit runs as a top-k (each task keeps ``n`` rows); the
    rank is then numbered over those ``n`` rows only.
    """
    rows = top_actors(db, genre)
    order = [F.col("num").desc(), F.col("actorid"), F.col("movieid"), F.col("directorid")]
    page = rows.orderBy(*order).limit(int(n))
    page = page.join(db.imdb_movies.select("movieid", "year"), "movieid", "left")
    return page.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "actorid", "actor", "num", "debut", "movieid", "film", "year", "director")


def distinct_cities(db: Tables, month: str = "201604", card_type: str = "VISA") -> DataFrame:
    """Distinct cities of customers with a card type who ordered (carts included) in ``yyyyMM``.

    Returns one row ``cities bigint``.
    """
    lo, hi = month_bounds(month)
    buyers = (db.shop_orders
              .filter((F.col("orderdate") >= F.lit(lo).cast("date"))
                      & (F.col("orderdate") < F.lit(hi).cast("date")))
              .select("customerid"))
    return (db.customers.filter(F.col("creditcardtype") == card_type)
            .join(buyers, "customerid", "left_semi")
            .agg(F.count_distinct("city").cast("bigint").alias("cities")))


def approx_distinct_cities(db: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cities per order month and card type, over all months.

    HyperLogLog++ sketches are built map-side and merged, so the shuffle
    carries one sketch per (month, card type) per task whatever the city
    skew.  With ``rsd=0.01`` the estimates stay well within 5%.

    Returns ``month string, card_type string, cities bigint``.
    """
    buyers = db.shop_orders.select("customerid", month_text("orderdate").alias("month")).distinct()
    cust = (db.customers.filter(F.col("creditcardtype").isNotNull())
            .select("customerid", F.col("creditcardtype").alias("card_type"), "city"))
    return (buyers.join(cust, "customerid")
            .groupBy("month", "card_type")
            .agg(F.approx_count_distinct("city", rsd).cast("bigint").alias("cities")))


def count_by_status(db: Tables, statuses: Sequence[str | None] = DEFAULT_STATUSES) -> DataFrame:
    """Orders per requested status (NULL = open carts); 0 for a status with no orders.

    Returns ``status string, orders bigint``.
    """
    spark = db.shop_orders.sparkSession
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(statuses)], "status string")
    counts = db.shop_orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    return (wanted.join(counts, wanted["status"].eqNullSafe(counts["status"]), "left")
            .select(wanted["status"], F.coalesce(counts["orders"], F.lit(0)).cast("bigint")
                    .alias("orders")))


def distinct_usernames(db: Tables) -> DataFrame:
    """Every distinct customer username (exact, case-sensitive)."""
    return db.customers.select("username").distinct()


def max_key(df: DataFrame, key: str) -> int:
    """The highest value of ``key`` (0 for an empty table): the base for new ids."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def max_keys(db: Tables) -> DataFrame:
    """Highest customer and order ids: ``table string, max_id bigint`` (0 when empty)."""
    parts = [db.customers.agg(F.max("customerid").alias("m")).select(
                 F.lit("customers").alias("table"), F.col("m")),
             db.shop_orders.agg(F.max("orderid").alias("m")).select(
                 F.lit("shop_orders").alias("table"), F.col("m"))]
    out = parts[0].unionByName(parts[1])
    return out.select("table", F.coalesce("m", F.lit(0)).cast("bigint").alias("max_id"))


def column_stats(df: DataFrame, columns: Sequence[str], top: int = 10,
                 approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Profile columns: NULL share, distinct count and the ``top`` most common values.

    The columns are unpivoted into ``(column, value)`` pairs and counted in
    one aggregation.  The top-``top`` filter on ``row_number`` lets Spark
    cut each column to ``top`` rows per task before the shuffle.

    The value counts feed both the ranking and the per-column figures, so
    they are written once.  With ``approximate`` the distinct count is a
    HyperLogLog estimate (relative error ``rsd``) taken straight from the
    rows.

    Returns ``column, rank int, value string, count bigint, nulls double, distinct bigint``.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("cv")).select("cv.column", "cv.value")
    per_value = materialize(long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")),
                            "column_values")
    if approximate:
        per_column = long.groupBy("column").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_rows"),
            F.approx_count_distinct("value", rsd).alias("distinct"))
    else:
        per_column = per_value.groupBy("column").agg(
            F.sum("count").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias("null_rows"),
            F.count("value").alias("distinct"))
    ranked = (per_value.filter(F.col("value").isNotNull())
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value"))))
              .filter(F.col("rank") <= int(top)))
    return ranked.join(per_column, "column").select(
        "column", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
        (F.col("null_rows") / F.col("rows")).cast("double").alias("nulls"),
        F.col("distinct").cast("bigint"))


def genre_sales_by_year(db: Tables) -> DataFrame:
    """Units and line revenue per genre and order year over closed orders.

    Lines are summed per (year, product) before they fan out to the film's
    genres, so the fan-out multiplies a small table, not the order lines.

    Returns ``year int, genre string, units bigint, revenue decimal(28,2)``.
    """
    orders = closed_orders(db).select("orderid", F.year("orderdate").alias("year"))
    per_product = (db.orderdetail.join(orders, "orderid")
                   .groupBy("year", "prod_id")
                   .agg(F.sum("quantity").alias("units"),
                        F.sum(F.coalesce("price", F.lit(0))).alias("revenue")))
    genres = db.imdb_moviegenres.select("movieid", "genre").distinct()
    return (per_product.join(db.products.select("prod_id", "movieid"), "prod_id")
            .join(genres, "movieid")
            .groupBy("year", "genre")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(WIDE_MONEY_TYPE).alias("revenue"))
            .select(F.col("year").cast("int"), "genre", "units", "revenue"))


def top_products(db: Tables, k: int = 100) -> DataFrame:
    """The ``k`` most sold products by units over closed orders (ties by smaller ``prod_id``).

    Units are summed with map-side partial aggregation, so the shuffle is
    one row per product per task, and the top-k keeps ``k`` rows per task.
    The counts are exact, which is within any count-error tolerance.

    Returns ``prod_id bigint, units bigint``.
    """
    units = (db.orderdetail.join(closed_orders(db).select("orderid"), "orderid")
             .groupBy("prod_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    return units.orderBy(F.col("units").desc(), F.col("prod_id")).limit(int(k))


def orders_by_month_status(db: Tables) -> DataFrame:
    """Orders and summed totals per order month and status (NULL status = open carts).

    A grouped count with map-side combining; on a table written by
    ``write_clustered`` (folders per month, files sorted by status) the
    same query with a month filter reads only that month's folder.

    Returns ``month string, status string, orders bigint, total decimal(28,2)``.
    """
    return (db.shop_orders.groupBy(month_text("orderdate").alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("totalamount").cast(WIDE_MONEY_TYPE).alias("total"))
            .select("month", "status", F.col("orders").cast("bigint"), "total"))
