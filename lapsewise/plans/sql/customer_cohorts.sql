-- The month of each customer's first purchase.
SELECT customer_id, min(order_month) AS cohort_month FROM ${customer_months} GROUP BY ALL
