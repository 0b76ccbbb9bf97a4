-- Customers and revenue per risk band, worst band first.
SELECT
    churn_risk_band,
    recommended_retention_action,
    count(*) AS customer_count,
    $quotient{100 * count(*); sum(count(*)) OVER ()} AS customer_share_pct,
    sum(s.lifetime_sales) AS lifetime_sales,
    $quotient{100 * sum(s.lifetime_sales); sum(sum(s.lifetime_sales)) OVER ()} AS sales_share_pct,
    $quotient{sum(days_since_last_order); count(*)} AS avg_days_since_last_order
FROM ${current_scores} s
GROUP BY min_score, churn_risk_band, recommended_retention_action
ORDER BY min_score DESC
