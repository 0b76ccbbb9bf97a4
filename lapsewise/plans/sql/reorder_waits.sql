-- Each order day with the wait until the next one, or until the end of the history.
SELECT
    *,
    lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date,
    (coalesce(next_date, max(order_date) OVER ()) - order_date)::INT AS wait_days
FROM (SELECT DISTINCT customer_id, order_date FROM order_lines)
