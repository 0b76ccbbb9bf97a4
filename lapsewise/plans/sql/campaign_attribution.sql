-- Each order with the last treated contact before it, if that contact's window was open.
SELECT
    customer_id, order_id, order_date, coalesce(order_sales, 0) AS order_sales, contact_id, campaign_id,
    (order_date - contact_date)::INT AS days_after_contact
FROM ${customer_orders} JOIN ${usable_contacts} USING (customer_id)
WHERE arm = 'treated' AND contact_date < order_date
QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY contacted_at DESC, contact_id DESC) = 1
    AND days_after_contact <= response_days
