-- Lift by campaign goal and band on the day of contact.
WITH responses AS (
    FROM ${campaign_responses}
    WHERE window_closed
    QUALIFY count(DISTINCT arm) OVER (PARTITION BY campaign_id) = 2
),
probes AS (SELECT DISTINCT customer_id, contact_date AS analysis_date FROM responses),
bands AS (SELECT customer_id, analysis_date AS contact_date, churn_risk_band FROM ${scores_at}),
counts AS (
    SELECT
        goal,
        coalesce(churn_risk_band, 'No History') AS band_at_contact,
        count(*) FILTER (arm = 'treated') AS treated_customers,
        count(*) FILTER (arm = 'control') AS control_customers,
        count(*) FILTER (arm = 'treated' AND response_orders > 0) AS treated_buyers,
        count(*) FILTER (arm = 'control' AND response_orders > 0) AS control_buyers
    FROM responses JOIN campaigns USING (campaign_id) LEFT JOIN bands USING (customer_id, contact_date)
    GROUP BY ALL
)
SELECT
    *,
    $quotient{100 * (treated_buyers * control_customers - control_buyers * treated_customers);
        treated_customers * control_customers} AS lift_pct
FROM counts
