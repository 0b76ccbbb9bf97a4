-- Customers per recency state on every day.
WITH silences AS (
    SELECT day, customer_id, day - max(order_date) AS days
    FROM ${history_dates} JOIN (SELECT DISTINCT customer_id, order_date FROM order_lines) ON order_date <= day
    GROUP BY day, customer_id
)
SELECT
    day AS status_date,
    count(*) AS total_customers,
    count(*) FILTER (days <= 30) AS active_customers,
    count(*) FILTER (days BETWEEN 31 AND 60) AS watch_customers,
    count(*) FILTER (days BETWEEN 61 AND 90) AS at_risk_customers,
    count(*) FILTER (days BETWEEN 91 AND 180) AS inactive_customers,
    count(*) FILTER (days > 180) AS lapsed_customers
FROM silences
GROUP BY day
