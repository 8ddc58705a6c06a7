SELECT 'imdb_movies' AS "table", CAST(count(*) AS BIGINT) AS rows, 3 AS columns FROM imdb_movies
UNION ALL SELECT 'imdb_moviegenres', count(*), 2 FROM imdb_moviegenres
UNION ALL SELECT 'imdb_moviecountries', count(*), 2 FROM imdb_moviecountries
UNION ALL SELECT 'imdb_movielanguages', count(*), 3 FROM imdb_movielanguages
UNION ALL SELECT 'imdb_people', count(*), 2 FROM imdb_people
UNION ALL SELECT 'imdb_credits', count(*), 4 FROM imdb_credits
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'inventory', count(*), 3 FROM inventory
UNION ALL SELECT 'customers', count(*), 23 FROM customers
UNION ALL SELECT 'shop_orders', count(*), 7 FROM shop_orders
UNION ALL SELECT 'orderdetail', count(*), 4 FROM orderdetail
UNION ALL SELECT 'shop_events', count(*), 15 FROM shop_events
