-- The next campaign's audience before the control group is drawn.
SELECT customer_id, churn_risk_band, recommended_retention_action, retention_priority_rank
FROM ${priority_rank} ranked
WHERE churn_risk_score >= 60
    AND NOT EXISTS (
        FROM campaign_contacts c
        WHERE c.customer_id = ranked.customer_id AND arm = 'treated'
            AND analysis_date - make_timestamp(epoch_us(contacted_at))::DATE BETWEEN 0 AND 30
    )
