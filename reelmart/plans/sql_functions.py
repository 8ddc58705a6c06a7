"""SQL entry points: the shop's queries as named SQL functions.

``register_sql`` makes the raw tables visible as temporary views and
defines temporary SQL functions over them, so SQL users can write::

    SELECT * FROM top_sales(2016, 2023);
    SELECT * FROM top_actors('Drama', 5);
    SELECT * FROM search_movies('the', array('Dr%', 'Sci-Fi'));
    SELECT month_text(orderdate), count(*) FROM shop_orders GROUP BY 1;

The function bodies are plain Spark SQL, planned by Catalyst like any
query (the table functions are inlined into the calling query).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelmart.sources.tables import Tables

MONTH_TEXT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION month_text(d DATE)
RETURNS STRING
RETURN date_format(d, 'yyyyMM')
"""

TOP_SALES_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION top_sales(year1 INT, year2 INT)
RETURNS TABLE (year INT, movieid BIGINT, film STRING, sales BIGINT)
RETURN
WITH per_product AS (
    SELECT year(o.orderdate) AS year, d.prod_id, sum(d.quantity) AS units
    FROM orderdetail d
    JOIN shop_orders o ON o.orderid = d.orderid
    WHERE o.status IS NOT NULL
      AND o.orderdate >= make_date(least(year1, year2), 1, 1)
      AND o.orderdate < make_date(greatest(year1, year2) + 1, 1, 1)
    GROUP BY 1, 2),
s AS (
    SELECT u.year, m.movieid, m.movietitle AS film, CAST(sum(u.units) AS BIGINT) AS sales
    FROM per_product u
    JOIN products p ON p.prod_id = u.prod_id
    JOIN imdb_movies m ON m.movieid = p.movieid
    GROUP BY 1, 2, 3),
ranked AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY sales DESC) AS place FROM s)
SELECT year, movieid, film, sales FROM ranked WHERE place = 1
"""

TOP_ACTORS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION top_actors(genre STRING, min_films INT)
RETURNS TABLE (actorid BIGINT, actor STRING, num INT, debut SMALLINT, movieid BIGINT, film STRING,
               directorid BIGINT, director STRING)
RETURN
WITH films AS (
    SELECT m.movieid, m.movietitle AS film,
           try_cast(split_part(m.year, '-', 1) AS SMALLINT) AS start_year
    FROM imdb_movies m
    LEFT SEMI JOIN imdb_moviegenres g ON g.movieid = m.movieid AND g.genre = top_actors.genre),
af AS (
    SELECT a.actorid, p.name AS actor, f.movieid, f.film, f.start_year
    FROM (SELECT DISTINCT personid AS actorid, movieid FROM imdb_credits WHERE role = 'actor') a
    JOIN films f ON f.movieid = a.movieid
    JOIN imdb_people p ON p.personid = a.actorid),
st AS (
    SELECT actorid, count(*) AS num, min(start_year) AS debut FROM af GROUP BY actorid
    HAVING count(*) >= min_films),
dir AS (
    SELECT c.personid AS directorid, c.movieid, p.name AS director
    FROM (SELECT DISTINCT personid, movieid FROM imdb_credits WHERE role = 'director') c
    JOIN imdb_people p ON p.personid = c.personid)
SELECT af.actorid, af.actor, CAST(st.num AS INT), CAST(st.debut AS SMALLINT), af.movieid, af.film,
       dir.directorid, dir.director
FROM af JOIN st ON st.actorid = af.actorid AND af.start_year = st.debut
JOIN dir ON dir.movieid = af.movieid
"""

SEARCH_MOVIES_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION search_movies(title STRING, genres ARRAY<STRING>)
RETURNS TABLE (movieid BIGINT, movietitle STRING)
RETURN
SELECT m.movieid, m.movietitle
FROM imdb_movies m
LEFT SEMI JOIN imdb_moviegenres g
  ON g.movieid = m.movieid
 AND (size(search_movies.genres) = 0 OR exists(search_movies.genres, p -> g.genre LIKE replace(p, '\\\\', '\\\\\\\\')))
WHERE contains(lower(m.movietitle), lower(search_movies.title))
"""

FUNCTIONS = (MONTH_TEXT_SQL, TOP_SALES_SQL, TOP_ACTORS_SQL, SEARCH_MOVIES_SQL)


def register_sql(spark: SparkSession, db: Tables) -> None:
    """Register the tables as temporary views and define the SQL functions."""
    for name, df in db.items():
        df.createOrReplaceTempView(name)
    for statement in FUNCTIONS:
        spark.sql(statement)
