-- Treated customers of uncontrolled campaigns against uncontacted customers of the same class.
WITH entries AS (
    SELECT r.*, coalesce(response_days, 30) AS response_days
    FROM ${campaign_responses} r JOIN campaigns USING (campaign_id)
    QUALIFY bool_and(arm = 'treated') OVER (PARTITION BY campaign_id)
),
studied AS (
    SELECT
        campaign_id, response_days,
        count(*) FILTER (window_closed) AS treated_customers,
        DATE '1970-01-01' + floor(avg(contact_date - DATE '1970-01-01') FILTER (window_closed))::INT AS comparison_date
    FROM entries
    GROUP BY campaign_id, response_days
),
members AS (
    SELECT campaign_id, customer_id, contact_date AS analysis_date, response_days, true AS is_treated
    FROM entries
    WHERE window_closed
    UNION ALL
    SELECT campaign_id, customer_id, comparison_date, response_days, false
    FROM studied JOIN ${customer_cohorts} known ON cohort_month <= comparison_date
    WHERE NOT EXISTS (
        FROM campaign_contacts c
        WHERE c.customer_id = known.customer_id AND arm = 'treated'
            AND make_timestamp(epoch_us(contacted_at))::DATE - comparison_date
                BETWEEN -60 AND greatest(studied.response_days, 60)
    ) AND NOT EXISTS (FROM entries e WHERE e.campaign_id = studied.campaign_id AND e.customer_id = known.customer_id)
),
probes AS (SELECT DISTINCT customer_id, analysis_date FROM members),
outcomes AS (
    SELECT
        *,
        EXISTS (
            FROM order_lines l
            WHERE l.customer_id = m.customer_id AND l.order_date - m.analysis_date BETWEEN 1 AND m.response_days
        )::INT AS bought
    FROM members m
),
classes AS (
    SELECT
        campaign_id,
        count(*) FILTER (is_treated) AS n1, avg(bought) FILTER (is_treated) AS p1,
        count(*) FILTER (NOT is_treated) AS n0, avg(bought) FILTER (NOT is_treated) AS p0
    FROM outcomes JOIN ${scores_at} USING (customer_id, analysis_date)
    GROUP BY
        campaign_id, churn_risk_band, least(days_since_last_order // 30, 12), least(floor(log2(active_order_days)), 5)
    HAVING n1 > 0 AND n0 > 0
)
SELECT
    campaign_id, campaign_name, comparison_date, treated_customers,
    coalesce(sum(n1), 0)::BIGINT AS matched_customers,
    coalesce(sum(n0), 0)::BIGINT AS comparison_customers,
    100 * sum(n1 * p1) / sum(n1) AS treated_rate_pct,
    100 * sum(n1 * p0) / sum(n1) AS matched_rate_pct,
    treated_rate_pct - matched_rate_pct AS lift_pct,
    100 * sqrt(sum(n1 * n1 * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0))) / sum(n1) AS lift_error_pct
FROM studied JOIN campaigns USING (campaign_id) LEFT JOIN classes USING (campaign_id)
GROUP BY campaign_id, campaign_name, comparison_date, treated_customers
