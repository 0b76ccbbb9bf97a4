-- Every customer scored on the latest order date.
WITH probes AS (SELECT DISTINCT customer_id, max(order_date) OVER () AS analysis_date FROM order_lines)
FROM ${scores_at}
