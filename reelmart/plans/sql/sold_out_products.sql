SELECT p.prod_id, p.price, p.description, i.stock, i.sales, CAST(NULL AS TIMESTAMP) AS empty_date
FROM products p JOIN inventory i ON i.prod_id = p.prod_id
WHERE i.stock = 0
