-- Lifetime value with cadence, recency and frequency segment.
SELECT
    customer_id, customer_name, analysis_date, first_order_date, last_order_date,
    customer_lifespan_days, days_since_last_order, total_orders, active_order_days, lifetime_sales,
    lifetime_profit, avg_line_sales, avg_order_value, profit_margin_pct, avg_days_between_orders,
    expected_reorder_days, inactivity_ratio, customer_segment
FROM ${current_scores}
