-- The records of each file's latest delivery as lists of fields. Every file has a row with place 1.
WITH files AS (
    SELECT
        file_name, delivery_id,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\r\n])+') AS records
    FROM order_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1
),
records AS (
    SELECT
        file_name, delivery_id, unnest(records) AS record,
        unnest(generate_series(1, greatest(len(records), 1))) AS place
    FROM files
),
split AS (
    SELECT
        * EXCLUDE (record),
        [
            nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
            FOR field IN regexp_extract_all(',' || record, ',("[^"]*"|[^",])*')
        ] AS f
    FROM records
)
SELECT
    *,
    first_value(f) OVER (PARTITION BY file_name ORDER BY place) IS NOT DISTINCT FROM [
        'customer_id', 'customer_name', 'order_id', 'order_date', 'sales', 'profit',
        'segment', 'region', 'state', 'city'
    ] AS loaded
FROM split
