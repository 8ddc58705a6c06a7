WITH e AS (
    SELECT DISTINCT event_id, customerid, profile.address1 AS address1, profile.email AS email,
           profile.creditcard AS creditcard, profile.username AS username,
           profile.balance AS balance, profile.loyalty AS loyalty
    FROM shop_events WHERE kind = 'profile_update'),
l AS (
    SELECT customerid,
           arg_max(address1, event_id) FILTER (WHERE address1 IS NOT NULL) AS address1,
           arg_max(email, event_id) FILTER (WHERE email IS NOT NULL) AS email,
           arg_max(creditcard, event_id) FILTER (WHERE creditcard IS NOT NULL) AS creditcard,
           arg_max(username, event_id) FILTER (WHERE username IS NOT NULL) AS username,
           arg_max(balance, event_id) FILTER (WHERE balance IS NOT NULL) AS balance,
           arg_max(loyalty, event_id) FILTER (WHERE loyalty IS NOT NULL) AS loyalty
    FROM e GROUP BY customerid)
SELECT c.customerid, coalesce(l.address1, c.address1) AS address1, coalesce(l.email, c.email) AS email,
       coalesce(l.creditcard, c.creditcard) AS creditcard, coalesce(l.username, c.username) AS username,
       coalesce(l.balance, c.balance) AS balance, coalesce(l.loyalty, c.loyalty) AS loyalty
FROM customers c LEFT JOIN l ON l.customerid = c.customerid
