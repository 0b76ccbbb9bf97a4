-- The Kaplan-Meier curve of the wait for the next order, per segment.
WITH waits AS (
    SELECT *, count(*) OVER (PARTITION BY segment ORDER BY wait_days DESC) AS at_risk
    FROM ${reorder_waits} JOIN ${latest_profile} USING (customer_id)
),
steps AS (SELECT segment, wait_days, at_risk, count(*) AS reorders FROM waits WHERE next_date IS NOT NULL GROUP BY ALL)
SELECT *, product(1 - reorders / at_risk) OVER (PARTITION BY segment ORDER BY wait_days) AS still_silent
FROM steps
