-- Every cell of the wide retention table, empty ones included.
WITH retention AS ${monthly_retention},
cells AS (
    SELECT cohort_month, unnest((SELECT list(DISTINCT cohort_period_month) FROM retention)) AS cohort_period_month
    FROM ${cohort_sizes}
)
SELECT
    cohort_month,
    'month_' || cohort_period_month AS column_name,
    (dense_rank() OVER (ORDER BY cohort_period_month))::INT AS column_position,
    retention_rate_pct
FROM cells LEFT JOIN retention USING (cohort_month, cohort_period_month)
