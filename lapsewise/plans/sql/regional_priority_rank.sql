-- The outreach ranking within each region.
WITH scoped AS (SELECT *, region AS scope FROM ${current_scores})
SELECT
    customer_id, region, churn_risk_score, lifetime_sales,
    retention_priority_score, retention_priority_rank, priority_group
FROM ${priorities}
