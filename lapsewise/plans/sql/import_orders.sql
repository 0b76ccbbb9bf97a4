-- The valid records of the partner's files whose header names each of the ten columns once.
WITH files AS (
    SELECT export_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS records
    FROM partner_exports
),
records AS (SELECT export_id, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM files),
split AS (
    SELECT
        export_id, place,
        [
            if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:])
            FOR field IN regexp_extract_all(',' || record, ',("[^"]*"|[^",])*')
        ] AS fields
    FROM records
),
headers AS (
    SELECT
        export_id, fields AS header,
        [
            'Client Ref', 'Client', 'Order Ref', 'Ordered', 'Net (EUR)', 'Margin', 'Cust. Group', 'Area', 'Province',
            'Town'
        ] AS wanted
    FROM split
    WHERE place = 1
),
picked AS (
    SELECT
        export_id,
        [nullif(trim(fields[list_position(header, name)], E' \t\r\n'), '') FOR name IN wanted] AS f
    FROM split JOIN headers USING (export_id)
    WHERE place > 1 AND len(fields) = len(header)
        AND list_sort([name FOR name IN header IF list_contains(wanted, name)]) = list_sort(wanted)
),
typed AS (
    SELECT
        export_id, f[1] AS customer_id, f[2] AS customer_name, f[3] AS order_id,
        try_strptime(regexp_extract(f[4], '^\d\d?\.\d\d?\.\d{4}$'), '%d.%m.%Y')::DATE AS order_date,
        try_cast(regexp_extract(f[5], '^[+-]?\d{1,13}(\.\d+)?$') AS DECIMAL(18, 4)) AS sales,
        try_cast(regexp_extract(f[6], '^[+-]?\d{1,13}(\.\d+)?$') AS DECIMAL(18, 4)) AS profit,
        f[7] AS segment, f[8] AS region, f[9] AS state, f[10] AS city, f
    FROM picked
)
SELECT * EXCLUDE (f)
FROM typed
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND year(order_date) >= 1900
    AND (sales IS NULL) = (f[5] IS NULL) AND (profit IS NULL) = (f[6] IS NULL)
