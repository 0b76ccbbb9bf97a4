-- All cohorts pooled by age.
SELECT
    cohort_period_month,
    sum(cohort_customers)::BIGINT AS eligible_customers,
    sum(buyers)::BIGINT AS retained_customers,
    $quotient{100 * sum(buyers); sum(cohort_customers)} AS retention_rate_pct
FROM ${cohort_periods}
GROUP BY ALL
