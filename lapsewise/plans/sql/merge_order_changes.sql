-- The order lines after each order's last valid event.
WITH winners AS (
    FROM ${checked_events}
    WHERE status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1
)
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM winners)
UNION ALL
SELECT customer_id, customer_name, order_id, order_date, line.sales, line.profit, segment, region, state, city
FROM (SELECT *, unnest(line_amounts) AS line FROM winners WHERE change_type != 'cancelled')
