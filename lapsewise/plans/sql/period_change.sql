-- Percent changes between the two 90-day periods.
SELECT
    customer_id, order_change_pct, sales_change_pct, profit_change_pct
FROM ${current_scores}
