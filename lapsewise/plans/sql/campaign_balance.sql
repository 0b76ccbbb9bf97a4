-- The two arms of each campaign compared as they stood on the day of contact.
WITH entries AS (SELECT campaign_id, customer_id, arm, contact_date AS analysis_date FROM ${campaign_responses}),
probes AS (SELECT DISTINCT customer_id, analysis_date FROM entries),
known AS (
    SELECT campaign_id, arm, churn_risk_score, days_since_last_order
    FROM entries JOIN ${scores_at} USING (customer_id, analysis_date)
),
arms AS (
    SELECT campaign_id, measure, arm, count(*) AS n, avg(value) AS mean, var_samp(value) AS variance
    FROM known UNPIVOT (value FOR measure IN (churn_risk_score, days_since_last_order))
    GROUP BY ALL
)
SELECT
    campaign_id, measure, t.n AS treated_customers, c.n AS control_customers,
    t.mean AS treated_mean, c.mean AS control_mean,
    (t.mean - c.mean) / nullif(sqrt(t.variance / t.n + c.variance / c.n), 0) AS z_score
FROM (FROM arms WHERE arm = 'treated') t JOIN (FROM arms WHERE arm = 'control') c USING (campaign_id, measure)
