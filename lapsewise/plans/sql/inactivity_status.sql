-- Each customer's recency state.
SELECT
    customer_id, days_since_last_order, inactivity_status
FROM ${current_scores}
