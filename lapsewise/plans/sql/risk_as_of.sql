-- Risk results as they stood 180 days before the end of the history.
SELECT
    customer_id, customer_name, analysis_date, first_order_date, last_order_date,
    customer_lifespan_days, days_since_last_order, expected_reorder_days, inactivity_ratio,
    total_orders, active_order_days, lifetime_sales, lifetime_profit, avg_order_value,
    profit_margin_pct, customer_segment, orders_last_90_days, orders_previous_90_days,
    sales_last_90_days, sales_previous_90_days, profit_last_90_days, sales_change_pct,
    profit_change_pct, behavior_trend, churn_risk_score, churn_risk_band, inactivity_status,
    churn_flag, declining_behavior_flag, recommended_retention_action
FROM ${scores_with_outcome}
