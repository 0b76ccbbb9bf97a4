-- How far seven features have moved in the last 180 days.
WITH features AS (
    SELECT unnest([
        'days_since_last_order', 'inactivity_ratio', 'total_orders', 'lifetime_sales', 'profit_margin_pct',
        'sales_last_90_days', 'churn_risk_score'
    ]) AS feature
),
sides AS (SELECT false AS now, * FROM ${risk_as_of} UNION ALL SELECT true, * FROM ${risk_indicators}),
cells AS (
    SELECT now, feature, value::DECIMAL(38, 2) AS value
    FROM (UNPIVOT (SELECT now, COLUMNS(* EXCLUDE (now))::VARCHAR FROM sides)
        ON days_since_last_order, inactivity_ratio, total_orders, lifetime_sales, profit_margin_pct,
            sales_last_90_days, churn_risk_score
        INTO NAME feature VALUE value)
),
walked AS (
    SELECT
        *,
        count(*) FILTER (NOT now) OVER whole AS baseline_count, count(*) FILTER (now) OVER whole AS current_count,
        count(*) FILTER (NOT now) OVER rising AS old_so_far, count(*) FILTER (now) OVER rising AS new_so_far
    FROM cells
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY value)
),
cuts AS (
    SELECT feature, k, min(value) AS cut
    FROM walked, range(1, 10) tenths(k)
    WHERE NOT now AND 10 * old_so_far >= k * baseline_count
    GROUP BY ALL
),
binned AS (SELECT *, (SELECT count(*) FROM cuts WHERE cuts.feature = c.feature AND cut < c.value) AS bin FROM cells c),
sizes AS (
    SELECT
        feature, baseline_count, current_count,
        max(abs(old_so_far / nullif(baseline_count, 0) - new_so_far / nullif(current_count, 0))) AS largest_gap
    FROM walked
    GROUP BY ALL
),
shares AS (
    SELECT
        feature,
        (count(*) FILTER (NOT now) + 0.5) / (baseline_count + 5) AS b,
        (count(*) FILTER (now) + 0.5) / (current_count + 5) AS c
    FROM (FROM sizes, range(10) bins(bin)) LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin, baseline_count, current_count
)
SELECT
    feature, coalesce(baseline_count, 0) AS baseline_count, coalesce(current_count, 0) AS current_count, largest_gap,
    if(largest_gap IS NULL, NULL, stability_index) AS stability_index
FROM features
    LEFT JOIN sizes USING (feature)
    LEFT JOIN (SELECT feature, sum((c - b) * ln(c / b)) AS stability_index FROM shares GROUP BY feature) USING (feature)
