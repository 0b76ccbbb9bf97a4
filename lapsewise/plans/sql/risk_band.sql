-- Each customer's risk band.
SELECT
    customer_id, churn_risk_score, churn_risk_band
FROM ${current_scores}
