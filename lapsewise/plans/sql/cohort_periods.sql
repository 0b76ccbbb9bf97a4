-- Every month that each cohort has lived, with its buyers and exact amounts.
WITH periods AS (
    SELECT
        *,
        unnest(generate_series(0, date_diff('month', cohort_month, ${analysis_date})))::INT AS cohort_period_month
    FROM ${cohort_sizes}
),
activity AS (
    SELECT
        cohort_month,
        date_diff('month', cohort_month, order_date)::INT AS cohort_period_month,
        count(DISTINCT customer_id) AS buyers, sum(sales) AS sales, sum(profit) AS profit
    FROM order_lines JOIN ${customer_cohorts} USING (customer_id)
    GROUP BY ALL
)
SELECT periods.*, coalesce(buyers, 0) AS buyers, coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit
FROM periods LEFT JOIN activity USING (cohort_month, cohort_period_month)
