-- The first new order of each customer who was flagged as churning.
SELECT
    customer_id, event_id, order_id, order_date, order_sales,
    (order_date - last_order_date)::INT AS silent_days, churn_risk_band
FROM ${placed_events} JOIN ${current_scores} USING (customer_id)
WHERE churn_flag = 1 AND order_date > analysis_date
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time, event_id) = 1
