SELECT DISTINCT genre FROM imdb_moviegenres
