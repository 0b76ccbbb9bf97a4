-- Purchases in the window after entering a campaign.
WITH entries AS (
    SELECT campaign_id, customer_id, arm, contact_date, response_days, sum(coalesce(contact_cost, 0)) OVER entry AS cost
    FROM ${usable_contacts}
    WINDOW entry AS (PARTITION BY campaign_id, customer_id)
    QUALIFY row_number() OVER (entry ORDER BY contacted_at, contact_id) = 1
)
SELECT
    campaign_id, e.customer_id, arm, contact_date,
    coalesce(${analysis_date} - contact_date >= response_days, false) AS window_closed,
    cost AS contact_cost,
    count(DISTINCT order_id) AS response_orders,
    coalesce(sum(sales), 0) AS response_sales,
    coalesce(sum(profit), 0) AS response_profit
FROM entries e
LEFT JOIN order_lines l ON l.customer_id = e.customer_id AND order_date - contact_date BETWEEN 1 AND response_days
GROUP BY campaign_id, e.customer_id, arm, contact_date, response_days, cost
