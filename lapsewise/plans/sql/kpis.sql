-- The executive KPIs over a relation called scored.
SELECT
    count(*) AS total_customers,
    count(*) FILTER (days_since_last_order <= 30) AS active_customers,
    count(*) FILTER (days_since_last_order BETWEEN 31 AND 90) AS customers_to_watch,
    count(*) FILTER (days_since_last_order > 90) AS inactive_or_churned_customers,
    count(*) FILTER (churn_risk_score >= 60) AS high_risk_customers,
    count(*) FILTER (churn_flag = 1) AS churned_customers,
    $quotient{100 * sum(churn_flag); count(*)} AS churn_rate_pct,
    sum(lifetime_sales) AS total_lifetime_sales,
    sum(if(churn_risk_score >= 60, lifetime_sales, 0)) AS revenue_at_high_risk,
    $quotient{100 * revenue_at_high_risk; total_lifetime_sales} AS revenue_at_high_risk_pct,
    $quotient{sum(days_since_last_order); count(*)} AS avg_days_since_last_order,
    $quotient{sum(churn_risk_score); count(*)} AS avg_churn_risk_score
FROM scored
