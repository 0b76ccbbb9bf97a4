-- The worse states that customers enter after the end of the history.
WITH days AS (
    SELECT customer_id, order_date FROM order_lines UNION SELECT customer_id, order_date FROM ${placed_events}
),
entries AS (
    SELECT
        customer_id,
        order_date + unnest([31, 61, 91, 181]) AS alert_date,
        unnest(['Watch', 'At Risk', 'Inactive', 'Churned']) AS inactivity_status,
        order_date AS last_order_date
    FROM days
)
FROM entries e
WHERE coalesce(alert_date > ${analysis_date}, true)
    AND alert_date <= (SELECT max(order_date) FROM days)
    AND NOT EXISTS (
        FROM days d
        WHERE d.customer_id = e.customer_id AND d.order_date > e.last_order_date AND d.order_date <= e.alert_date
    )
