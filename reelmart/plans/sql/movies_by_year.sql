SELECT movieid, movietitle, year FROM imdb_movies WHERE year = '1949'
