-- One row per customer and order.
SELECT
    customer_id, order_id, min(order_date) AS order_date,
    count(*) AS line_count, sum(sales) AS order_sales, sum(profit) AS order_profit
FROM order_lines
GROUP BY customer_id, order_id
