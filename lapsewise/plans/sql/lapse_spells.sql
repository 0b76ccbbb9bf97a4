-- Silences of over 180 days and what followed.
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY order_date))::INT AS spell_number,
    order_date AS last_order_date,
    order_date + 181 AS lapse_date,
    next_date AS return_date,
    wait_days AS silent_days,
    (
        SELECT sum(coalesce(sales, 0)) FROM order_lines l
        WHERE l.customer_id = w.customer_id AND l.order_date BETWEEN w.next_date AND w.next_date + 89
    ) AS return_sales
FROM ${reorder_waits} w
WHERE wait_days > 180
