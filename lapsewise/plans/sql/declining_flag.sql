-- Whether each customer's trend points down.
SELECT
    customer_id, behavior_trend, declining_behavior_flag
FROM ${current_scores}
