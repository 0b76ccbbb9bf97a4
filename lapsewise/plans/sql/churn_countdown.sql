-- The first flagged day of each unflagged customer, found by scoring every coming day.
WITH unflagged AS (FROM ${current_scores} WHERE churn_flag = 0),
probes AS (
    SELECT customer_id, analysis_date + unnest(generate_series(1, 181 - days_since_last_order))::INT AS analysis_date
    FROM unflagged
),
flagged AS (
    SELECT customer_id, min(analysis_date) AS flag_date, arg_min(churn_risk_score, analysis_date) AS score_on_flag_date
    FROM ${scores_at}
    WHERE churn_flag = 1
    GROUP BY customer_id
)
SELECT
    customer_id, churn_risk_score, days_since_last_order,
    (flag_date - analysis_date)::INT AS days_left, flag_date, score_on_flag_date
FROM unflagged LEFT JOIN flagged USING (customer_id)
