-- Mean days between a customer's consecutive lines.
SELECT
    customer_id,
    $quotient{sum(order_date - previous_order_date); count(previous_order_date)} AS avg_days_between_orders
FROM ${order_sequence}
GROUP BY customer_id
HAVING count(*) > 1
