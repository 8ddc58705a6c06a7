"""Catalogue reads: film lists, genre and director sets, search, products.

Pages (``catalog_page``, ``search_page``) cut the film list first and then
aggregate genres and directors for the kept films only: the aggregation
reads the bridge tables through a semi join instead of building lists for
the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.sources.tables import Tables

def empty_names() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def _keep(df: DataFrame, key: str, wanted) -> DataFrame:
    """Rows whose ``key`` is in ``wanted`` (a list or a one-column DataFrame); all rows for None."""
    if wanted is None:
        return df
    if isinstance(wanted, DataFrame):
        return df.join(wanted.select(F.col(wanted.columns[0]).alias(key)), key, "left_semi")
    return df.filter(F.col(key).isin(list(wanted)))


def movies_by_year(db: Tables, year: str = "1949") -> DataFrame:
    """Films whose year text equals ``year`` exactly (ranges never match)."""
    return db.imdb_movies.filter(F.col("year") == F.lit(str(year)))


def list_genres(db: Tables) -> DataFrame:
    """The distinct genre names."""
    return db.imdb_moviegenres.select("genre").distinct()


def movie_genres(db: Tables, movies: DataFrame | None = None) -> DataFrame:
    """``movieid, genres``: the sorted distinct genre names of each film with a genre.

    ``movies`` (a DataFrame with ``movieid``) limits the films considered.
    """
    bridge = db.imdb_moviegenres
    if movies is not None:
        bridge = bridge.join(movies.select("movieid"), "movieid", "left_semi")
    return bridge.groupBy("movieid").agg(F.sort_array(F.collect_set("genre")).alias("genres"))


def credited_names(db: Tables, role: str, movies: DataFrame | None = None) -> DataFrame:
    """``movieid, personid, name`` for credits with a role, named from ``imdb_people``."""
    credits = db.imdb_credits.filter(F.col("role") == role).select("movieid", "personid")
    if movies is not None:
        credits = credits.join(movies.select("movieid"), "movieid", "left_semi")
    return credits.join(db.imdb_people.select("personid", "name"), "personid")


def movie_directors(db: Tables, movies: DataFrame | None = None) -> DataFrame:
    """``movieid, directors``: sorted distinct director names of each film with a named director."""
    return (credited_names(db, "director", movies)
            .groupBy("movieid").agg(F.sort_array(F.collect_set("name")).alias("directors")))


def movie_actors(db: Tables, movies: DataFrame | None = None) -> DataFrame:
    """``movieid, actors``: sorted distinct cast names of each film with a named actor."""
    return (credited_names(db, "actor", movies)
            .groupBy("movieid").agg(F.sort_array(F.collect_set("name")).alias("actors")))


def _decorate(db: Tables, films: DataFrame, genres_required: bool = False) -> DataFrame:
    """Attach ``genres`` and ``directors`` lists ([] when none) to a film list."""
    genres = movie_genres(db, films)
    directors = movie_directors(db, films)
    how = "inner" if genres_required else "left"
    return (films.join(genres, "movieid", how)
            .join(directors, "movieid", "left")
            .withColumn("genres", F.coalesce("genres", empty_names()))
            .withColumn("directors", F.coalesce("directors", empty_names())))


def movie_details(db: Tables, movie_ids=None) -> DataFrame:
    """``movieid, movietitle, year, genres, directors`` for films that have a genre.

    ``movie_ids`` is a list or a one-column DataFrame of ids (all films by default).
    """
    films = _keep(db.imdb_movies, "movieid", movie_ids)
    return _decorate(db, films, genres_required=True).select(
        "movieid", "movietitle", "year", "genres", "directors")


def _first_films(films: DataFrame, n: int) -> DataFrame:
    """The ``n`` films with the smallest ``movieid``, with ``rank``; a top-k, then a tiny window."""
    kept = films.orderBy("movieid").limit(int(n))
    return kept.withColumn("rank", F.row_number().over(Window.orderBy("movieid")).cast("int"))


def catalog_page(db: Tables, n: int = 100) -> DataFrame:
    """The first ``n`` films by ``movieid`` with genre and director lists ([] when none)."""
    page = _first_films(db.imdb_movies, n)
    return _decorate(db, page).select("rank", "movieid", "movietitle", "year", "genres", "directors")


def like_any(c: Column, patterns: Iterable[str]) -> Column:
    """``c LIKE p1 OR c LIKE p2 ...``; '%' and '_' are always wildcards, a backslash is itself."""
    cond = None
    for p in patterns:
        term = c.like(p.replace("\\", "\\\\"))
        cond = term if cond is None else (cond | term)
    return cond


def search_movies(db: Tables, title: str, genres: Sequence[str] = ()) -> DataFrame:
    """Films whose title contains ``title`` (case-insensitive) with a genre matching a pattern.

    ``genres`` are LIKE patterns matched case-sensitively; an empty list
    accepts any genre.  A film without genres never matches.  Returns
    ``movieid, movietitle``, one row per film.
    """
    bridge = db.imdb_moviegenres
    patterns = list(genres)
    if patterns:
        bridge = bridge.filter(like_any(F.col("genre"), patterns))
    films = db.imdb_movies.filter(
        F.lower("movietitle").contains(title.lower()))
    return films.join(bridge.select("movieid"), "movieid", "left_semi").select("movieid", "movietitle")


def search_page(db: Tables, title: str, genres: Sequence[str] = (), n: int = 1000) -> DataFrame:
    """Up to ``n`` search hits (smallest ids first) with their genre and director lists."""
    hits = search_movies(db, title, genres).select("movieid")
    films = db.imdb_movies.join(hits, "movieid", "left_semi")
    page = _first_films(films, n)
    return _decorate(db, page).select("rank", "movieid", "movietitle", "year", "genres", "directors")


def movie_products(db: Tables, movie_ids=None) -> DataFrame:
    """Products of films with their stock; products without an inventory row are hidden."""
    products = _keep(db.products, "movieid", movie_ids)
    return (products.join(db.inventory.select("prod_id", "stock"), "prod_id")
            .select("movieid", "prod_id", "price", "description", "stock"))


def product_cards(db: Tables, prod_ids=None) -> DataFrame:
    """``prod_id, title, price, description`` of products with an inventory row and a film."""
    products = _keep(db.products, "prod_id", prod_ids)
    return (products.join(db.inventory.select("prod_id"), "prod_id", "left_semi")
            .join(db.imdb_movies.select("movieid", F.col("movietitle").alias("title")), "movieid")
            .select("prod_id", "title", "price", "description"))


def product_price_stock(db: Tables, prod_ids=None) -> DataFrame:
    """``prod_id, price, stock`` for listed products; stock is NULL without an inventory row."""
    products = _keep(db.products, "prod_id", prod_ids)
    return (products.select("prod_id", "price")
            .join(db.inventory.select("prod_id", "stock"), "prod_id", "left"))


def initial_alerts(db: Tables) -> DataFrame:
    """The alert table as built at load: one alert per inventory row with stock 0.

    Returns ``inventoryid bigint, empty_date timestamp`` (the date is unknown, so NULL).
    """
    return db.inventory.filter(F.col("stock") == 0).select(
        F.col("prod_id").alias("inventoryid"), F.lit(None).cast("timestamp").alias("empty_date"))


def sold_out_products(db: Tables, alerts: DataFrame | None = None) -> DataFrame:
    """Alerted products with price, description, stock, sales and the alert date."""
    alerts = initial_alerts(db) if alerts is None else alerts
    return (db.products.select("prod_id", "price", "description")
            .join(alerts.select(F.col("inventoryid").alias("prod_id"), "empty_date"), "prod_id")
            .join(db.inventory.select("prod_id", "stock", "sales"), "prod_id")
            .select("prod_id", "price", "description", "stock", "sales", "empty_date"))
