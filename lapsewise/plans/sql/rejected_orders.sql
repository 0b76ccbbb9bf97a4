-- The refused raw rows as received.
SELECT unnest(received), reject_reason FROM ${validated_orders} WHERE reject_reason IS NOT NULL
