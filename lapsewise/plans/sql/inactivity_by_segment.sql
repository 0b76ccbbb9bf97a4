-- Silence for every setting of the three dashboard filters.
WITH settings AS (
    SELECT
        grouping(segment, customer_segment, churn_risk_band)::INT AS unfiltered_mask,
        segment, customer_segment, churn_risk_band,
        count(*) AS customer_count,
        $quotient{sum(days_since_last_order); count(*)} AS avg_days_since_last_order,
        list_sort(list(days_since_last_order)) AS days
    FROM ${current_scores}
    GROUP BY CUBE (segment, customer_segment, churn_risk_band)
    HAVING count(*) > 0
)
SELECT
    * EXCLUDE (days),
    days[(customer_count + 1) // 2] AS median_days,
    days[(9 * customer_count + 9) // 10] AS p90_days,
    days[-1] AS max_days
FROM settings
