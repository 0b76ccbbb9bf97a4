-- Customers and value behind each recommended action.
SELECT
    recommended_retention_action,
    count(*) AS customer_count,
    coalesce(sum(lifetime_sales), 0) AS lifetime_sales,
    coalesce(sum(lifetime_profit), 0) AS lifetime_profit,
    round_even(sum(churn_risk_score)::DOUBLE / count(*) * 100, 0) / 100 AS avg_churn_risk_score,
    round_even(sum(days_since_last_order)::DOUBLE / count(*) * 100, 0) / 100 AS avg_days_since_last_order
FROM ${current_scores}
GROUP BY ALL
ORDER BY avg_churn_risk_score DESC
