-- The twenty most valuable customers of the two worst bands.
SELECT
    customer_id, customer_name, segment, region, churn_risk_band, churn_risk_score,
    days_since_last_order, lifetime_sales, lifetime_profit, recommended_retention_action
FROM ${current_scores}
WHERE churn_risk_score >= 60
ORDER BY lifetime_sales DESC NULLS LAST, customer_id
LIMIT 20
