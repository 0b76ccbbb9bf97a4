-- KPIs for the whole business and for each region, state and city.
SELECT
    ['city', 'state', 'region', 'total'][1 + grouping(region) + grouping(state) + grouping(city)] AS geo_level,
    region, state, city,
    count(*) AS total_customers,
    count(*) FILTER (churn_risk_score >= 60) AS high_risk_customers,
    count(*) FILTER (churn_flag = 1) AS churned_customers,
    $quotient{100 * sum(churn_flag); count(*)} AS churn_rate_pct,
    sum(lifetime_sales) AS total_lifetime_sales,
    sum(if(churn_risk_score >= 60, lifetime_sales, 0)) AS revenue_at_high_risk,
    $quotient{100 * revenue_at_high_risk; total_lifetime_sales} AS revenue_at_high_risk_pct,
    $quotient{sum(churn_risk_score); count(*)} AS avg_churn_risk_score
FROM ${current_scores}
GROUP BY ROLLUP (region, state, city)
