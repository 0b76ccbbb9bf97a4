-- Each feed event once, with its status and exact totals.
SELECT DISTINCT
    *,
    coalesce(len(line_amounts), 0) AS line_count,
    coalesce(list_sum([line.sales FOR line IN line_amounts]), 0)::DECIMAL(38, 4) AS order_sales,
    coalesce(list_sum([line.profit FOR line IN line_amounts]), 0)::DECIMAL(38, 4) AS order_profit,
    CASE
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN event_time IS NULL THEN 'missing_event_time'
        WHEN change_type = 'cancelled' THEN 'valid'
        WHEN coalesce(change_type, '') NOT IN ('placed', 'amended') THEN 'unknown_change_type'
        WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN order_date IS NULL THEN 'missing_order_date'
        WHEN line_count = 0 THEN 'no_lines'
        ELSE 'valid'
    END AS status
FROM order_feed
