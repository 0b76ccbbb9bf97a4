-- Lift and net gain of each campaign.
WITH arms AS (
    SELECT
        campaign_id, arm, count(*) AS n, count(*) FILTER (response_orders > 0) AS buyers,
        sum(response_profit) AS profit, sum(contact_cost) AS cost, buyers / n * (1 - buyers / n) / n AS variance
    FROM ${campaign_responses}
    WHERE window_closed
    GROUP BY campaign_id, arm
)
SELECT
    campaign_id, campaign_name,
    coalesce(t.n, 0) AS treated_customers, coalesce(c.n, 0) AS control_customers,
    coalesce(t.buyers, 0) AS treated_buyers, coalesce(c.buyers, 0) AS control_buyers,
    $quotient{100 * (t.buyers * c.n - c.buyers * t.n); t.n * c.n} AS lift_pct,
    100 * sqrt(t.variance + c.variance) AS lift_error_pct,
    $quotient{(t.profit - t.cost - c.cost) * c.n - t.n * c.profit; c.n} AS net_gain
FROM campaigns
LEFT JOIN (FROM arms WHERE arm = 'treated') t USING (campaign_id)
LEFT JOIN (FROM arms WHERE arm = 'control') c USING (campaign_id)
