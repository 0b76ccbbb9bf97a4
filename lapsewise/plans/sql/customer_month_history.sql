-- Active months with the customer's first and previous one.
WITH months AS ${customer_months}
SELECT
    m.*,
    least(m.order_month, min(earlier.order_month)) AS first_order_month,
    max(earlier.order_month) AS previous_order_month
FROM months m
LEFT JOIN months earlier ON earlier.customer_id = m.customer_id AND earlier.order_month < m.order_month
GROUP BY m.customer_id, m.order_month, m.monthly_orders, m.monthly_sales, m.monthly_profit
