-- Value per active month times the active months expected in the next year.
WITH curve AS ${retention_curve},
ages AS (
    SELECT
        customer_id,
        date_diff('month', min(order_month), ${analysis_date})::INT AS age_months,
        count(*) AS active_months
    FROM ${customer_months}
    GROUP BY customer_id
),
ahead AS (
    SELECT
        *,
        least(age_months + unnest(generate_series(1, 12)), (SELECT max(cohort_period_month) FROM curve))
            AS cohort_period_month
    FROM ages
),
expected AS (
    SELECT
        customer_id, age_months, active_months,
        sum(retained_customers / eligible_customers) AS expected_active_months
    FROM ahead JOIN curve USING (cohort_period_month)
    GROUP BY ALL
)
SELECT
    expected.*,
    lifetime_sales::DOUBLE / active_months * expected_active_months AS forecast_sales,
    lifetime_profit::DOUBLE / active_months * expected_active_months AS forecast_profit
FROM expected JOIN ${current_scores} USING (customer_id)
