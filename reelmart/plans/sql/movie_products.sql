SELECT p.movieid, p.prod_id, p.price, p.description, i.stock
FROM products p JOIN inventory i ON i.prod_id = p.prod_id
