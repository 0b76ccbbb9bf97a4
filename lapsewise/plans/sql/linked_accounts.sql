-- Accounts joined through shared names and places, over chains of any length.
WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, customer_name, state, city
    FROM order_lines
    WHERE customer_name != '' AND state != '' AND city != ''
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM identities a JOIN identities b USING (customer_name, state, city)
),
reach (customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM order_lines
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
),
buyers AS (SELECT customer_id, min(reached) AS buyer_id, count(*) AS linked_count FROM reach GROUP BY ALL),
accounts AS (SELECT customer_id, max(order_date) AS last_order_date FROM order_lines GROUP BY ALL)
SELECT
    *,
    max(last_order_date) OVER (PARTITION BY buyer_id) AS buyer_last_order_date,
    max(last_order_date) OVER () - last_order_date > 180
        AND max(last_order_date) OVER () - buyer_last_order_date <= 180 AS false_churn
FROM buyers JOIN accounts USING (customer_id)
