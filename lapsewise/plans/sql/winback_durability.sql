-- Returns after a lapse, and those followed by another order within 180 days.
WITH outcomes AS (
    SELECT
        181 + (silent_days - 181) // 90 * 90 AS min_days_away,
        EXISTS (
            FROM order_lines l WHERE l.customer_id = s.customer_id AND order_date - return_date BETWEEN 1 AND 180
        ) AS lasted
    FROM ${lapse_spells} s
    WHERE return_date + 180 <= ${analysis_date}
)
SELECT
    min_days_away,
    count(*) AS returns,
    count(*) FILTER (lasted) AS lasting_returns,
    $quotient{100 * lasting_returns; count(*)} AS lasting_pct
FROM outcomes
GROUP BY min_days_away
