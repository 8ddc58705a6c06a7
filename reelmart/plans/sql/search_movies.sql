-- Titles containing 'the' (any case) with a genre matching LIKE '%a%'.
SELECT movieid, movietitle FROM imdb_movies m
WHERE movietitle ILIKE '%the%'
  AND EXISTS (SELECT 1 FROM imdb_moviegenres g WHERE g.movieid = m.movieid AND g.genre LIKE '%a%')
