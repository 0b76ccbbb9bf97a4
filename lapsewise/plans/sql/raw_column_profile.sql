-- What is missing, padded or unreadable in each raw column.
WITH cells AS (
    SELECT column_name, value, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS text
    FROM orders_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
checked AS (
    SELECT
        *,
        CASE
            WHEN column_name IN ('customer_id', 'order_id') THEN regexp_full_match(text, '\d{1,18}')
            WHEN column_name IN ('sales', 'profit') THEN regexp_full_match(text, '[+-]?\d{1,13}(\.\d+)?')
            WHEN column_name = 'order_date' THEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                AND coalesce(year(try_strptime(text, '%m/%d/%Y')), 0) >= 1900
            ELSE true
        END AS readable
    FROM cells
)
SELECT
    column_name,
    count(checked.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (text = '') AS blank_count,
    count(*) FILTER (text != '' AND text != value) AS padded_count,
    count(*) FILTER (text != '' AND NOT readable) AS invalid_count,
    count(DISTINCT nullif(text, '')) AS distinct_count,
    max(length(value))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE orders_raw)) LEFT JOIN checked USING (column_name)
GROUP BY column_name
