-- The recommended action for each customer.
SELECT
    customer_id, churn_risk_score, recommended_retention_action
FROM ${current_scores}
