-- Cadence between order days, and the score that it would give.
WITH probes AS (SELECT DISTINCT customer_id, max(order_date) OVER () AS analysis_date FROM order_lines),
gaps AS (
    SELECT
        customer_id,
        $quotient{sum(next_date - order_date); count(next_date)} AS mean_gap_days,
        median(next_date - order_date)::DECIMAL(38, 2) AS median_gap_days
    FROM ${reorder_waits}
    GROUP BY customer_id
),
by_day AS (
    SELECT * REPLACE (coalesce(mean_gap_days, 90) AS avg_days_between_orders)
    FROM ${features_at} JOIN gaps USING (customer_id)
),
rescored AS (WITH features AS (FROM by_day) FROM ${score_features})
SELECT
    customer_id, mean_gap_days, median_gap_days,
    rescored.expected_reorder_days AS day_expected_reorder_days,
    rescored.churn_risk_score AS day_score,
    rescored.churn_risk_band AS day_band,
    usual.churn_risk_score,
    usual.churn_risk_band
FROM rescored JOIN ${current_scores} usual USING (customer_id)
