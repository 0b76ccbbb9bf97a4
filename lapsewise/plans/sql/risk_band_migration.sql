-- Moves between bands over the last 90 days.
WITH probes AS (SELECT DISTINCT customer_id, max(order_date) OVER () - 90 AS analysis_date FROM order_lines),
moves AS (
    SELECT coalesce(earlier.churn_risk_band, 'New') AS from_band, today.churn_risk_band AS to_band, today.lifetime_sales
    FROM ${current_scores} today LEFT JOIN ${scores_at} earlier USING (customer_id)
)
SELECT
    from_band, to_band,
    count(*) AS customer_count,
    $quotient{100 * count(*); sum(count(*)) OVER (PARTITION BY from_band)} AS share_pct,
    sum(lifetime_sales) AS lifetime_sales
FROM moves
GROUP BY from_band, to_band
