-- One-time, repeat or loyal.
SELECT
    customer_id, total_orders, customer_segment
FROM ${current_scores}
