-- The orders of critical-risk customers in sequence.
SELECT
    customer_id,
    order_id,
    (row_number() OVER along)::INT AS order_number,
    order_date,
    (order_date - lag(order_date) OVER along)::INT AS days_since_previous,
    line_count, order_sales, order_profit,
    sum(coalesce(order_sales, 0)) OVER along AS running_sales
FROM ${customer_orders}
WHERE customer_id IN (SELECT customer_id FROM ${current_scores} WHERE churn_risk_band = 'Critical Risk')
WINDOW along AS (PARTITION BY customer_id ORDER BY order_date, order_id)
