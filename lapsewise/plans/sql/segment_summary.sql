-- Customers, value and inactivity per frequency segment, band, status and action.
SELECT
    customer_segment, churn_risk_band, inactivity_status, recommended_retention_action,
    count(*) AS customer_count,
    sum(lifetime_sales) AS lifetime_sales,
    sum(lifetime_profit) AS lifetime_profit,
    $quotient{sum(days_since_last_order); count(*)} AS avg_days_since_last_order,
    $quotient{sum(churn_risk_score); count(*)} AS avg_churn_risk_score,
    $quotient{sum(inactivity_ratio); count(*)} AS avg_inactivity_ratio
FROM ${current_scores}
GROUP BY ALL
ORDER BY avg_churn_risk_score DESC
