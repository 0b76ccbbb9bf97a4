-- Period activity with its percent changes and the trend label.
SELECT
    customer_id, customer_name, orders_last_90_days, orders_previous_90_days, sales_last_90_days,
    sales_previous_90_days, profit_last_90_days, profit_previous_90_days, orders_last_12_months,
    sales_last_12_months, order_change_pct, sales_change_pct, profit_change_pct, behavior_trend
FROM ${current_scores}
