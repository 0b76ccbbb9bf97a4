-- Orders and money in the two 90-day periods and the last year.
SELECT
    customer_id, customer_name, orders_last_90_days, orders_previous_90_days, sales_last_90_days,
    sales_previous_90_days, profit_last_90_days, profit_previous_90_days, orders_last_12_months,
    sales_last_12_months
FROM ${current_scores}
