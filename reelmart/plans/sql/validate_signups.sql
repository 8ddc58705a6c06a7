-- First failed sign-up rule per distinct sign-up event (RE2: '$' is the end of text).
WITH s AS (
    SELECT DISTINCT event_id, profile.username AS username, profile.email AS email,
           profile.address1 AS address1, profile.creditcard AS creditcard
    FROM shop_events WHERE kind = 'signup'),
t AS (
    SELECT s.*,
           CASE WHEN username IS NULL OR NOT regexp_matches(username, '^[a-zA-Z0-9]{6,}\n?$') THEN 'username'
                WHEN username IN (SELECT username FROM customers WHERE username IS NOT NULL) THEN 'taken'
                WHEN email IS NULL OR NOT regexp_matches(email, '^[a-zA-Z0-9_]+@[a-zA-Z0-9_]+\.[a-z]+\n?$') THEN 'email'
                WHEN address1 IS NULL OR NOT regexp_matches(address1, '^[^\n]{1,50}\n?$') THEN 'address'
                WHEN creditcard IS NULL OR NOT regexp_matches(creditcard, '^[0-9]{16}\n?$') THEN 'card'
           END AS r0
    FROM s),
fv AS (SELECT username, min(event_id) AS first_id FROM t WHERE r0 IS NULL GROUP BY username)
SELECT t.event_id, t.username,
       CASE WHEN t.r0 IS NULL AND t.event_id > fv.first_id THEN 'repeat' ELSE t.r0 END AS reason
FROM t LEFT JOIN fv ON fv.username = t.username
