-- The share of each cohort that buys in each month.
SELECT
    cohort_month,
    order_month AS activity_month,
    date_diff('month', cohort_month, order_month)::INT AS cohort_period_month,
    cohort_customers,
    count(*) AS retained_customers,
    cohort_customers - count(*) AS inactive_from_cohort,
    $quotient{100 * count(*); cohort_customers} AS retention_rate_pct
FROM ${customer_months} JOIN ${customer_cohorts} USING (customer_id) JOIN ${cohort_sizes} USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_customers
