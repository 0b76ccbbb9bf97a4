-- Each customer's reorder horizon.
SELECT
    customer_id, avg_days_between_orders, expected_reorder_days
FROM ${current_scores}
