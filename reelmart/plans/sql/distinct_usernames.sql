SELECT DISTINCT username FROM customers
