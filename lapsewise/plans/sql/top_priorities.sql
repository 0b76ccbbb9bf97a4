-- The ten customers to contact first.
SELECT
    retention_priority_rank, customer_name, churn_risk_band, inactivity_status,
    days_since_last_order, lifetime_sales, recommended_retention_action
FROM ${priority_rank}
ORDER BY retention_priority_rank, lifetime_sales DESC NULLS LAST, customer_id
LIMIT 10
