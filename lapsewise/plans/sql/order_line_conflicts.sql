-- Customers with several names, and orders with several customers or dates.
WITH claims AS (
    SELECT 'customer_names' AS conflict, customer_id AS subject_id, customer_name AS claim, order_date FROM order_lines
    UNION ALL
    SELECT 'order_customers', order_id, customer_id::VARCHAR, order_date FROM order_lines
    UNION ALL
    SELECT 'order_dates', order_id, order_date::VARCHAR, order_date FROM order_lines
)
SELECT
    conflict, subject_id, count(DISTINCT claim) AS variants, count(*) AS line_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM claims
GROUP BY conflict, subject_id
HAVING variants > 1
