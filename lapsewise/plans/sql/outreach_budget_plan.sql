-- Each customer's best-paying kind of campaign, funded from the best gain per cost downwards.
-- A quotient to four places is a hundredth of the hundredfold quotient to two.
WITH responses AS (
    FROM ${campaign_responses}
    WHERE window_closed
    QUALIFY count(DISTINCT arm) OVER (PARTITION BY campaign_id) = 2
),
probes AS (SELECT DISTINCT customer_id, contact_date AS analysis_date FROM responses),
bands AS (SELECT customer_id, analysis_date AS contact_date, churn_risk_band AS band_at_contact FROM ${scores_at}),
costs AS (
    SELECT goal, band_at_contact, greatest($quotient{100 * sum(contact_cost); count(*)} * 0.01, 0) AS contact_cost
    FROM responses JOIN campaigns USING (campaign_id) JOIN bands USING (customer_id, contact_date)
    WHERE arm = 'treated'
    GROUP BY goal, band_at_contact
),
customers AS ${risk_indicators},
choices AS (
    SELECT
        customer_id, churn_risk_band, goal, contact_cost,
        $quotient{lift_pct * coalesce(lifetime_profit, 0) - 100 * contact_cost * total_orders; total_orders} * 0.01
            AS expected_gain
    FROM ${campaign_lift_by_band} JOIN costs USING (goal, band_at_contact)
        JOIN customers ON churn_risk_band = band_at_contact
    WHERE lift_pct > 0 AND expected_gain > 0
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY expected_gain DESC, goal) = 1
),
rated AS (SELECT *, $quotient{100 * expected_gain; contact_cost} * 0.01 AS gain_per_cost FROM choices)
SELECT
    *,
    sum(contact_cost) OVER (ORDER BY gain_per_cost DESC NULLS FIRST, customer_id) AS cumulative_cost,
    cumulative_cost <= 0.25 * (SELECT count(*) FROM customers) AS funded
FROM rated
