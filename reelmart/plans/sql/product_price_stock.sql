SELECT p.prod_id, p.price, i.stock FROM products p LEFT JOIN inventory i ON i.prod_id = p.prod_id
