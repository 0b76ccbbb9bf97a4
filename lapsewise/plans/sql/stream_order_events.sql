-- The landed feed once all events are in.
SELECT
    event_id, order_id, change_type, status, line_count, order_sales,
    epoch_us(sent_at) - epoch_us(event_time) > 86400000000 AS is_late
FROM ${checked_events}
