-- Customers acquired per month.
SELECT cohort_month, count(*) AS cohort_customers FROM ${customer_cohorts} GROUP BY ALL
