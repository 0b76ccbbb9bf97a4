-- Lifecycle counts and totals per month.
SELECT
    order_month,
    count(*) AS active_customers,
    count(*) FILTER (first_order_month = order_month) AS new_customers,
    active_customers - new_customers AS repeat_customers,
    count(*) FILTER (order_month - previous_order_month > 90) AS reactivated_customers,
    sum(monthly_orders)::BIGINT AS total_orders,
    sum(monthly_sales) AS total_sales,
    sum(monthly_profit) AS total_profit
FROM ${customer_month_history}
GROUP BY order_month
