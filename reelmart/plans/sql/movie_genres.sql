SELECT movieid, list_sort(list_distinct(list(genre))) AS genres FROM imdb_moviegenres GROUP BY movieid
