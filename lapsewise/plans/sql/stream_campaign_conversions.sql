-- The first order within 720 hours of each treated contact.
SELECT
    contact_id, campaign_id, customer_id, event_id, order_id,
    (epoch_us(event_time) - epoch_us(contacted_at)) // 1000000 AS seconds_to_order
FROM campaign_contacts JOIN ${placed_events} USING (customer_id)
WHERE arm = 'treated' AND epoch_us(event_time) - epoch_us(contacted_at) BETWEEN 1 AND 720 * 3600000000
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY event_time, event_id) = 1
