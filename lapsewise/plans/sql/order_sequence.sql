-- Each line with the date of the customer's previous line.
SELECT customer_id, order_id, order_date, lag(order_date) OVER along AS previous_order_date
FROM order_lines
WINDOW along AS (PARTITION BY customer_id ORDER BY order_date, order_id)
