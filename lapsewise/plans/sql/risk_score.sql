-- The score and its six components.
SELECT
    customer_id, recency_points, ratio_points, trend_points, silence_points, one_time_points,
    loss_points, churn_risk_score
FROM ${current_scores}
