SELECT c.movieid, list_sort(list_distinct(list(p.name))) AS directors
FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid
WHERE c.role = 'director'
GROUP BY c.movieid
