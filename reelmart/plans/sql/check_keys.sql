-- Key, not-null and length rule violations of the declared table rules.
WITH k AS (
    SELECT 'imdb_movies' AS t, 'movieid' AS cols, count(*) - count(DISTINCT movieid) AS pk,
           count(*) FILTER (WHERE movieid IS NULL) AS n1, NULL AS n2, NULL AS n3 FROM imdb_movies
    UNION ALL SELECT 'imdb_people', 'personid', count(*) - count(DISTINCT personid),
           count(*) FILTER (WHERE personid IS NULL), NULL, NULL FROM imdb_people
    UNION ALL SELECT 'products', 'prod_id', count(*) - count(DISTINCT prod_id),
           count(*) FILTER (WHERE prod_id IS NULL), NULL, NULL FROM products
    UNION ALL SELECT 'inventory', 'prod_id', count(*) - count(DISTINCT prod_id),
           count(*) FILTER (WHERE prod_id IS NULL), NULL, NULL FROM inventory
    UNION ALL SELECT 'customers', 'customerid', count(*) - count(DISTINCT customerid),
           count(*) FILTER (WHERE customerid IS NULL), NULL, NULL FROM customers
    UNION ALL SELECT 'shop_orders', 'orderid', count(*) - count(DISTINCT orderid),
           count(*) FILTER (WHERE orderid IS NULL), NULL, NULL FROM shop_orders
    UNION ALL SELECT 'orderdetail', 'orderid,prod_id',
           count(*) - count(DISTINCT CASE WHEN orderid IS NOT NULL AND prod_id IS NOT NULL
                                          THEN (orderid, prod_id) END),
           count(*) FILTER (WHERE orderid IS NULL), count(*) FILTER (WHERE prod_id IS NULL), NULL
    FROM orderdetail
    UNION ALL SELECT 'imdb_credits', 'personid,movieid,role',
           count(*) - count(DISTINCT CASE WHEN personid IS NOT NULL AND movieid IS NOT NULL AND role IS NOT NULL
                                          THEN (personid, movieid, role) END),
           count(*) FILTER (WHERE personid IS NULL), count(*) FILTER (WHERE movieid IS NULL),
           count(*) FILTER (WHERE role IS NULL)
    FROM imdb_credits)
SELECT t AS "table", 'primary_key' AS rule, cols AS columns, CAST(pk AS BIGINT) AS violations FROM k
UNION ALL SELECT t, 'not_null', split_part(cols, ',', 1), CAST(n1 AS BIGINT) FROM k
UNION ALL SELECT t, 'not_null', split_part(cols, ',', 2), CAST(n2 AS BIGINT) FROM k WHERE n2 IS NOT NULL
UNION ALL SELECT t, 'not_null', split_part(cols, ',', 3), CAST(n3 AS BIGINT) FROM k WHERE n3 IS NOT NULL
UNION ALL SELECT 'imdb_moviegenres', 'length', 'genre',
       CAST(count(*) FILTER (WHERE length(genre) > 32) AS BIGINT) FROM imdb_moviegenres
UNION ALL SELECT 'imdb_moviecountries', 'length', 'country',
       CAST(count(*) FILTER (WHERE length(country) > 32) AS BIGINT) FROM imdb_moviecountries
UNION ALL SELECT 'imdb_movielanguages', 'length', 'language',
       CAST(count(*) FILTER (WHERE length(language) > 32) AS BIGINT) FROM imdb_movielanguages
