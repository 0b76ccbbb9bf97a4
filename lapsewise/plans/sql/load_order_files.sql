-- The well-formed records of all readable files.
SELECT
    file_name, f[1] AS customer_id, f[2] AS customer_name, f[3] AS order_id, f[4] AS order_date, f[5] AS sales,
    f[6] AS profit, f[7] AS segment, f[8] AS region, f[9] AS state, f[10] AS city
FROM ${delivered_records}
WHERE loaded AND place > 1 AND len(f) = 10
