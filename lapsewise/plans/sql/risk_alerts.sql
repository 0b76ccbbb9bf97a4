-- Customers whose band is worse than 30 days ago.
WITH probes AS (SELECT DISTINCT customer_id, max(order_date) OVER () - 30 AS analysis_date FROM order_lines)
SELECT
    customer_id, today.analysis_date AS alert_date, today.customer_name,
    earlier.churn_risk_band AS previous_band, earlier.churn_risk_score AS previous_score,
    today.churn_risk_band, today.churn_risk_score, today.lifetime_sales, today.recommended_retention_action
FROM ${current_scores} today JOIN ${scores_at} earlier USING (customer_id)
WHERE today.min_score > earlier.min_score
