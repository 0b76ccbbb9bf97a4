-- Silence as a multiple of the reorder horizon.
SELECT
    customer_id, days_since_last_order, expected_reorder_days, inactivity_ratio
FROM ${current_scores}
