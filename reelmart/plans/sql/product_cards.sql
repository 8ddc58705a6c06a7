SELECT p.prod_id, m.movietitle AS title, p.price, p.description
FROM products p JOIN imdb_movies m ON m.movieid = p.movieid
WHERE p.prod_id IN (SELECT prod_id FROM inventory)
