-- Today's bands carried forward by the observed month-end moves.
WITH RECURSIVE bands (band) AS (VALUES ('Healthy'), ('Low Risk'), ('Medium Risk'), ('High Risk'), ('Critical Risk')),
moves AS MATERIALIZED (
    SELECT
        churn_risk_band AS band,
        lead(churn_risk_band) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS target
    FROM ${backfill_risk_snapshots}
    WHERE snapshot_date = last_day(snapshot_date)
    QUALIFY target IS NOT NULL
),
chances AS MATERIALIZED (
    SELECT band, pairs.target, coalesce(avg((moves.target = pairs.target)::INT), (band = pairs.target)::INT) AS chance
    FROM (SELECT band, unnest(list(band) OVER ()) AS target FROM bands) pairs LEFT JOIN moves USING (band)
    GROUP BY band, pairs.target
),
forecast (months_ahead, churn_risk_band, expected_customers, expected_lifetime_sales) AS (
    SELECT 0, band, count(customer_id)::DOUBLE, coalesce(sum(lifetime_sales), 0)::DOUBLE
    FROM bands LEFT JOIN ${current_scores} ON churn_risk_band = band
    GROUP BY band
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance), sum(expected_lifetime_sales * chance)
    FROM forecast JOIN chances ON churn_risk_band = band
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
FROM forecast
