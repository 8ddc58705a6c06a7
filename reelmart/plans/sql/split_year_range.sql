SELECT movieid, movietitle, year,
       TRY_CAST(split_part(year, '-', 1) AS SMALLINT) AS start_year,
       CASE WHEN strpos(year, '-') = 0 THEN TRY_CAST(year AS SMALLINT)
            ELSE TRY_CAST(substr(year, strpos(year, '-') + 1) AS SMALLINT) END AS end_year
FROM imdb_movies
