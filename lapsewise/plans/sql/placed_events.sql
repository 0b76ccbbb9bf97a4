-- The valid events that place an order.
FROM ${checked_events} WHERE status = 'valid' AND change_type = 'placed'
