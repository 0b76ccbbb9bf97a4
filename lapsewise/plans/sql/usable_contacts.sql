-- Complete contacts of known campaigns, once each.
SELECT DISTINCT
    contact_id, campaign_id, customer_id, contacted_at, arm, contact_cost,
    make_timestamp(epoch_us(contacted_at))::DATE AS contact_date,
    coalesce(response_days, 30) AS response_days
FROM campaign_contacts JOIN campaigns USING (campaign_id)
WHERE customer_id IS NOT NULL AND contacted_at IS NOT NULL AND arm IN ('treated', 'control')
