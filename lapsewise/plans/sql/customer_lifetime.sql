-- Each customer's whole buying history.
SELECT
    customer_id, customer_name, first_order_date, last_order_date, total_orders, active_order_days,
    lifetime_sales, lifetime_profit, avg_line_sales, avg_order_value, profit_margin_pct
FROM ${current_scores}
