-- Risk results on every month end and on the last day.
WITH dates AS (FROM ${history_dates} WHERE day = last_day(day) OR day = ${analysis_date}),
probes AS (
    SELECT customer_id, day AS analysis_date FROM ${customer_cohorts} JOIN dates ON day >= cohort_month
)
SELECT
    analysis_date AS snapshot_date, customer_id, days_since_last_order, total_orders, lifetime_sales,
    behavior_trend, churn_risk_score, churn_risk_band, inactivity_status, churn_flag
FROM ${scores_at}
