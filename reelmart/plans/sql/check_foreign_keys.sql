SELECT 'shop_orders' AS child, 'customerid' AS "column", 'customers' AS parent,
       CAST(count(*) AS BIGINT) AS orphans
FROM shop_orders c WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM customers WHERE customerid IS NOT NULL)
UNION ALL SELECT 'orderdetail', 'orderid', 'shop_orders', count(*) FROM orderdetail
WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM shop_orders WHERE orderid IS NOT NULL)
UNION ALL SELECT 'orderdetail', 'prod_id', 'products', count(*) FROM orderdetail
WHERE prod_id IS NOT NULL AND prod_id NOT IN (SELECT prod_id FROM products WHERE prod_id IS NOT NULL)
UNION ALL SELECT 'inventory', 'prod_id', 'products', count(*) FROM inventory
WHERE prod_id IS NOT NULL AND prod_id NOT IN (SELECT prod_id FROM products WHERE prod_id IS NOT NULL)
UNION ALL SELECT 'products', 'movieid', 'imdb_movies', count(*) FROM products
WHERE movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM imdb_movies WHERE movieid IS NOT NULL)
UNION ALL SELECT 'imdb_credits', 'personid', 'imdb_people', count(*) FROM imdb_credits
WHERE personid IS NOT NULL AND personid NOT IN (SELECT personid FROM imdb_people WHERE personid IS NOT NULL)
UNION ALL SELECT 'imdb_credits', 'movieid', 'imdb_movies', count(*) FROM imdb_credits
WHERE movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM imdb_movies WHERE movieid IS NOT NULL)
UNION ALL SELECT 'imdb_moviegenres', 'movieid', 'imdb_movies', count(*) FROM imdb_moviegenres
WHERE movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM imdb_movies WHERE movieid IS NOT NULL)
UNION ALL SELECT 'imdb_moviecountries', 'movieid', 'imdb_movies', count(*) FROM imdb_moviecountries
WHERE movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM imdb_movies WHERE movieid IS NOT NULL)
UNION ALL SELECT 'imdb_movielanguages', 'movieid', 'imdb_movies', count(*) FROM imdb_movielanguages
WHERE movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM imdb_movies WHERE movieid IS NOT NULL)
