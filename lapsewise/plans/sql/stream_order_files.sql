-- The load ledger once all deliveries are in.
WITH orders_raw AS ${load_order_files},
outcomes AS (
    SELECT
        received.file_name,
        count(*) - count(reject_reason) AS accepted,
        count(reject_reason) AS rejected,
        sum(v.sales) FILTER (reject_reason IS NULL) AS sales
    FROM ${validated_orders}
    GROUP BY ALL
),
files AS (
    SELECT file_name, delivery_id, loaded, count(*) FILTER (loaded AND len(f) != 10) AS malformed_records
    FROM ${delivered_records}
    GROUP BY ALL
)
SELECT
    file_name, delivery_id, if(loaded, 'loaded', 'refused') AS status, coalesce(accepted, 0) AS accepted_lines,
    coalesce(rejected, 0) AS rejected_lines, malformed_records, coalesce(sales, 0) AS accepted_sales
FROM files LEFT JOIN outcomes USING (file_name)
