-- Exact value percentiles among all customers.
WITH scoped AS (SELECT *, 0 AS scope FROM ${current_scores})
SELECT customer_id, lifetime_sales, lifetime_profit, sales_percentile, profit_percentile
FROM ${priorities}
