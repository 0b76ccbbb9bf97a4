-- Each raw row with its trimmed texts (t), its parsed values (v) and its first fault.
WITH trimmed AS (
    SELECT received, t
    FROM orders_raw received,
        LATERAL (
            SELECT nullif(trim(COLUMNS(*), ' ' || chr(9) || chr(13) || chr(10)), '') FROM (SELECT unnest(received))
        ) t
),
parsed AS (
    SELECT
        *,
        struct_pack(
            customer_id := try_cast(regexp_extract(t.customer_id, '^\d{1,18}$') AS BIGINT),
            order_id := try_cast(regexp_extract(t.order_id, '^\d{1,18}$') AS BIGINT),
            order_date := try_strptime(regexp_extract(t.order_date, '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y')::DATE,
            sales := try_cast(regexp_extract(t.sales, '^[+-]?\d{1,13}(\.\d+)?$') AS DECIMAL(18, 4)),
            profit := try_cast(regexp_extract(t.profit, '^[+-]?\d{1,13}(\.\d+)?$') AS DECIMAL(18, 4))
        ) AS v
    FROM trimmed
)
SELECT
    *,
    CASE
        WHEN t.customer_id IS NULL THEN 'missing_customer_id'
        WHEN v.customer_id IS NULL THEN 'invalid_customer_id'
        WHEN t.order_id IS NULL THEN 'missing_order_id'
        WHEN v.order_id IS NULL THEN 'invalid_order_id'
        WHEN t.order_date IS NULL THEN 'missing_order_date'
        WHEN v.order_date IS NULL OR year(v.order_date) < 1900 THEN 'invalid_order_date'
        WHEN t.sales IS NOT NULL AND v.sales IS NULL THEN 'invalid_sales'
        WHEN t.profit IS NOT NULL AND v.profit IS NULL THEN 'invalid_profit'
    END AS reject_reason
FROM parsed
