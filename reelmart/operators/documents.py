"""Nested film documents and genre-based recommendations.

Related films are found through genre *signatures* (a film's sorted,
distinct genre set) instead of comparing films pairwise:

* films are grouped by signature, and each signature keeps only its best
  ``k + 1`` films (newest first) - a film never needs more candidates than
  that from one signature;
* signature pairs are found with equi joins on subsets: a signature ``T``
  contains ``S`` exactly when ``S`` is one of ``T``'s subsets, and ``S``
  and ``T`` share at least ``m`` genres exactly when they have a common
  subset of size ``m``.  Signatures are few (a handful of genres per
  film), so the subset lists stay small, and no pair is produced that is
  not a real candidate;
* candidates are ranked per source signature and only then joined back to
  the films, so each film receives at most ``k + 1`` rows.

The films with their signatures feed four branches, so they are written
once per relation instead of being aggregated four times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.expressions import first_year, strip_title_tag
from reelmart.operators.catalog import credited_names, empty_names, movie_genres
from reelmart.session import materialize
from reelmart.sources.tables import Tables

SEPARATOR = "\u001f"

DEFAULT_COUNTRY = "UK"
DEFAULT_DOC_COUNT = 400
DEFAULT_RELATED = 10


def latest_by_country(db: Tables, country: str = DEFAULT_COUNTRY,
                      n: int = DEFAULT_DOC_COUNT) -> DataFrame:
    """A country's ``n`` newest films by year text (NULL first), then smallest id.

    ``title`` drops the last ``' (tag)'`` of the title (NULL when there is
    none) and ``year`` is the first year as a number.  Returns
    ``rank int, movieid bigint, title string, year smallint``.
    """
    in_country = db.imdb_moviecountries.filter(F.col("country") == country).select("movieid")
    order = [F.col("year").desc_nulls_first(), F.col("movieid")]
    films = (db.imdb_movies.join(in_country, "movieid", "left_semi")
             .orderBy(*order).limit(int(n)))
    return films.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movieid",
        strip_title_tag("movietitle").alias("title"),
        first_year("year").alias("year"))


def _subsets(genres: str) -> Column:
    """All non-empty subsets of a sorted, non-empty genre array, each still sorted."""
    return F.expr(
        f"transform(sequence(1, shiftleft(1, size({genres})) - 1), "
        f"m -> filter({genres}, (g, i) -> (shiftright(m, i) & 1) = 1))")


def _signature(arr: Column) -> Column:
    return F.array_join(arr, SEPARATOR)


def _signed_films(films: DataFrame, sets: DataFrame) -> DataFrame:
    """``movieid, year, genres, sig, n`` for films with at least one genre."""
    return (films.select("movieid", "year").join(sets.select("movieid", "genres"), "movieid")
            .filter(F.size("genres") > 0)
            .withColumn("sig", _signature(F.col("genres")))
            .withColumn("n", F.size("genres")))


def _best_per_signature(signed: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` newest films of each signature: ``sig_t, cand, cand_year``."""
    w = Window.partitionBy("sig").orderBy(F.col("year").desc_nulls_last(), F.col("movieid"))
    return (signed.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= keep)
            .select(F.col("sig").alias("sig_t"), F.col("movieid").alias("cand"),
                    F.col("year").alias("cand_year")))


def _signature_subsets(signed: DataFrame) -> DataFrame:
    """``sig_t, genres_t, sub``: every non-empty subset signature of every signature."""
    sigs = signed.select("sig", "genres").distinct()
    return sigs.select(F.col("sig").alias("sig_t"), F.col("genres").alias("genres_t"),
                       F.explode(_subsets("genres")).alias("sub")).select(
        "sig_t", "genres_t", _signature(F.col("sub")).alias("sub"))


def most_related(films: DataFrame, sets: DataFrame, k: int = DEFAULT_RELATED) -> DataFrame:
    """For each film A, up to ``k`` other films whose genre set contains all of A's genres.

    ``films`` has ``movieid, year`` and ``sets`` has ``movieid, genres``
    (sorted distinct).  The kept films are the newest (NULL years last),
    ties by smaller id.  Returns ``movieid, rank int, related_movieid,
    related_year``.
    """
    signed = materialize(_signed_films(films, sets), "film_signatures")
    best = _best_per_signature(signed, k + 1)
    subsets = _signature_subsets(signed)
    sources = signed.select(F.col("sig").alias("sig_s")).distinct()
    pairs = subsets.join(sources, subsets["sub"] == sources["sig_s"]).select("sig_s", "sig_t")
    cand = pairs.join(best, "sig_t")
    w_s = Window.partitionBy("sig_s").orderBy(F.col("cand_year").desc_nulls_last(), F.col("cand"))
    cand = (cand.withColumn("r", F.row_number().over(w_s)).filter(F.col("r") <= k + 1)
            .select("sig_s", "cand", "cand_year"))
    per_film = (signed.select("movieid", F.col("sig").alias("sig_s")).join(cand, "sig_s")
                .filter(F.col("cand") != F.col("movieid")))
    w_a = Window.partitionBy("movieid").orderBy(F.col("cand_year").desc_nulls_last(), F.col("cand"))
    return (per_film.withColumn("rank", F.row_number().over(w_a)).filter(F.col("rank") <= k)
            .select("movieid", F.col("rank").cast("int"), F.col("cand").alias("related_movieid"),
                    F.col("cand_year").cast("smallint").alias("related_year")))


def related(films: DataFrame, sets: DataFrame, k: int = DEFAULT_RELATED) -> DataFrame:
    """For each film A with ``n`` genres, up to ``k`` films sharing ``c`` genres, ``n/2 <= c < n``.

    The ``k`` kept films have the largest ``c``, then the newest year
    (NULL last), then the smallest id; they are then ranked by year
    descending (NULL last) and id.  Returns ``movieid, rank int,
    related_movieid, shared int, related_year``.
    """
    signed = materialize(_signed_films(films, sets), "film_signatures")
    best = _best_per_signature(signed, k + 1)
    subsets = _signature_subsets(signed)
    sources = (signed.filter(F.col("n") >= 2).select("sig", "genres", "n").distinct()
               .select(F.col("sig").alias("sig_s"), F.col("genres").alias("genres_s"), "n",
                       F.explode(_subsets("genres")).alias("sub"))
               .filter(F.size("sub") == F.expr("CAST(ceil(n / 2.0) AS INT)"))
               .select("sig_s", "genres_s", "n", _signature(F.col("sub")).alias("sub")))
    pairs = (sources.join(subsets, "sub")
             .select("sig_s", "genres_s", "n", "sig_t", "genres_t").distinct()
             .withColumn("shared", F.size(F.array_intersect("genres_s", "genres_t")))
             .filter(F.col("shared") < F.col("n"))
             .select("sig_s", "sig_t", "shared"))
    cand = pairs.join(best, "sig_t")
    w_s = Window.partitionBy("sig_s").orderBy(
        F.col("shared").desc(), F.col("cand_year").desc_nulls_last(), F.col("cand"))
    cand = (cand.withColumn("r", F.row_number().over(w_s)).filter(F.col("r") <= k)
            .select("sig_s", "cand", "cand_year", "shared"))
    per_film = signed.select("movieid", F.col("sig").alias("sig_s")).join(cand, "sig_s")
    w_a = Window.partitionBy("movieid").orderBy(F.col("cand_year").desc_nulls_last(), F.col("cand"))
    return (per_film.withColumn("rank", F.row_number().over(w_a))
            .select("movieid", F.col("rank").cast("int"), F.col("cand").alias("related_movieid"),
                    F.col("shared").cast("int"),
                    F.col("cand_year").cast("smallint").alias("related_year")))


def film_years(db: Tables) -> DataFrame:
    """``movieid, movietitle, year smallint`` (the first year of the year text)."""
    return db.imdb_movies.select("movieid", "movietitle", first_year("year").alias("year"))


def most_related_movies(db: Tables, k: int = DEFAULT_RELATED) -> DataFrame:
    """:func:`most_related` over the whole catalogue."""
    return most_related(film_years(db), movie_genres(db), k)


def related_movies(db: Tables, k: int = DEFAULT_RELATED) -> DataFrame:
    """:func:`related` over the whole catalogue."""
    return related(film_years(db), movie_genres(db), k)


def _as_list(rel: DataFrame, titles: DataFrame, name: str) -> DataFrame:
    """Collect a relation into ``movieid, name array<struct<title,year>>`` in rank order."""
    named = rel.join(titles.select(F.col("movieid").alias("related_movieid"),
                                   F.col("title").alias("rel_title")), "related_movieid")
    return named.groupBy("movieid").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "rel_title", "related_year"))),
            lambda x: F.struct(x["rel_title"].alias("title"),
                               x["related_year"].cast("smallint").alias("year"))).alias(name))


def build_documents(db: Tables, films: DataFrame, with_related: bool = True,
                    k: int = DEFAULT_RELATED) -> DataFrame:
    """One nested document per film of ``films`` (``movieid, title, year``).

    Genres, directors and actors are separate sorted-distinct aggregates
    joined on ``movieid``, so the arrays never multiply each other.  The
    two related lists are computed within the given film set.
    """
    base = films.select("movieid", "title", "year")
    genres = movie_genres(db, base)
    directors = (credited_names(db, "director", base).groupBy("movieid")
                 .agg(F.sort_array(F.collect_set("name")).alias("directors")))
    actors = (credited_names(db, "actor", base).groupBy("movieid")
              .agg(F.sort_array(F.collect_set("name")).alias("actors")))
    docs = (base.join(genres, "movieid", "left").join(directors, "movieid", "left")
            .join(actors, "movieid", "left"))
    for c in ("genres", "directors", "actors"):
        docs = docs.withColumn(c, F.coalesce(c, empty_names()))
    if not with_related:
        return docs
    sets = genres
    most = _as_list(most_related(base, sets, k), base, "most_related_movies")
    rel = _as_list(related(base, sets, k), base, "related_movies")
    empty = F.array().cast("array<struct<title:string,year:smallint>>")
    return (docs.join(most, "movieid", "left").join(rel, "movieid", "left")
            .withColumn("most_related_movies", F.coalesce("most_related_movies", empty))
            .withColumn("related_movies", F.coalesce("related_movies", empty))
            .select("movieid", "title", F.col("year").cast("smallint"), "genres", "directors",
                    "actors", "most_related_movies", "related_movies"))


def export_documents(db: Tables, country: str = DEFAULT_COUNTRY,
                     n: int = DEFAULT_DOC_COUNT) -> DataFrame:
    """Documents for a country's ``n`` newest films.

    The film set feeds six branches (genres, directors, cast, titles and
    the two related lists), so it is written once and read back instead of
    being recomputed by each branch.
    """
    return build_documents(db, materialize(latest_by_country(db, country, n), "document_films"))


def docs_by_genre_years(db: Tables, genre: str = "Sci-Fi", lo: int = 1994,
                        hi: int = 1998) -> DataFrame:
    """Films with a genre and a first year in ``[lo, hi]``: ``movieid, movietitle, year, genres``."""
    with_genre = db.imdb_moviegenres.filter(F.col("genre") == genre).select("movieid")
    films = (film_years(db).join(with_genre, "movieid", "left_semi")
             .filter(F.col("year").between(int(lo), int(hi))))
    return films.join(movie_genres(db, films), "movieid").select(
        "movieid", "movietitle", "year", "genres")


def docs_by_title_pattern(db: Tables, genre: str = "Drama", year: int = 1998,
                          regex: str = ", The$", country: str = DEFAULT_COUNTRY,
                          n: int = DEFAULT_DOC_COUNT) -> DataFrame:
    """Documents of a country's newest films with a genre, a first year and a title regex.

    The regex is searched anywhere in the (tag-stripped) title, case
    sensitively; only ``\\n`` ends a line, so ``$`` also matches before one
    final newline.  Returns ``movieid, title, year``.
    """
    films = latest_by_country(db, country, n)
    with_genre = db.imdb_moviegenres.filter(F.col("genre") == genre).select("movieid")
    return (films.join(with_genre, "movieid", "left_semi")
            .filter((F.col("year") == int(year)) & F.col("title").rlike("(?d)" + regex))
            .select("movieid", "title", "year"))


def docs_with_all_actors(db: Tables, actors: Sequence[str]) -> DataFrame:
    """Films whose cast includes every listed name; an empty list matches nothing.

    Returns ``movieid, movietitle, actors`` (the film's sorted distinct cast).
    """
    wanted = list(dict.fromkeys(actors))
    cast = credited_names(db, "actor")
    if not wanted:
        return (db.imdb_movies.filter(F.lit(False))
                .select("movieid", "movietitle", empty_names().alias("actors")))
    matching = (cast.filter(F.col("name").isin(wanted))
                .groupBy("movieid").agg(F.count_distinct("name").alias("hits"))
                .filter(F.col("hits") == len(wanted)).select("movieid"))
    films = db.imdb_movies.join(matching, "movieid", "left_semi")
    full_cast = (credited_names(db, "actor", films).groupBy("movieid")
                 .agg(F.sort_array(F.collect_set("name")).alias("actors")))
    return films.join(full_cast, "movieid").select("movieid", "movietitle", "actors")
