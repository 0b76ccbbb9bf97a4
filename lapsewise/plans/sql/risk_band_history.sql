-- Unbroken stays in a band. Within a stay, the two row numbers keep their distance.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY customer_id, churn_risk_band ORDER BY snapshot_date) AS stay
    FROM ${backfill_risk_snapshots}
),
stays AS (
    SELECT
        customer_id, churn_risk_band,
        min(snapshot_date) AS valid_from, count(*) AS snapshots, max(churn_risk_score) AS peak_score
    FROM numbered
    GROUP BY customer_id, churn_risk_band, stay
)
SELECT
    customer_id, valid_from, lead(valid_from) OVER along AS valid_to,
    churn_risk_band, lag(churn_risk_band) OVER along AS previous_band, snapshots, peak_score
FROM stays
WINDOW along AS (PARTITION BY customer_id ORDER BY valid_from)
