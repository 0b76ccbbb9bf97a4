-- Whether each customer counts as churning.
SELECT
    customer_id, churn_risk_score, days_since_last_order, churn_flag
FROM ${current_scores}
