-- Every customer scored 180 days before the end, and whether they then bought nothing more.
WITH probes AS (SELECT DISTINCT customer_id, max(order_date) OVER () - 180 AS analysis_date FROM order_lines)
SELECT
    *,
    NOT EXISTS (FROM order_lines l WHERE l.customer_id = s.customer_id AND l.order_date > s.analysis_date) AS lapsed
FROM ${scores_at} s
