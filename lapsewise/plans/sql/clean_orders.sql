-- The accepted raw rows, typed, under each customer's latest name.
SELECT
    v.customer_id,
    first_value(t.customer_name) OVER (
        PARTITION BY v.customer_id
        ORDER BY v.order_date DESC, v.order_id DESC, t.segment, t.region, t.state, t.city, t.customer_name
    ) AS customer_name,
    v.order_id, v.order_date, v.sales, v.profit, t.segment, t.region, t.state, t.city
FROM ${validated_orders}
WHERE reject_reason IS NULL
