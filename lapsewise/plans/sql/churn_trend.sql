-- The executive KPIs on each snapshot date.
WITH snapshots AS MATERIALIZED ${backfill_risk_snapshots}
SELECT *
FROM (SELECT DISTINCT snapshot_date FROM snapshots) dates,
    LATERAL (WITH scored AS (FROM snapshots s WHERE s.snapshot_date = dates.snapshot_date) FROM ${kpis})
