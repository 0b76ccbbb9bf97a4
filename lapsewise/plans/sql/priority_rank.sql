-- All customers in outreach order.
WITH scoped AS (SELECT *, 0 AS scope FROM ${customer_detail})
SELECT * EXCLUDE (scope, sales_percentile, profit_percentile)
FROM ${priorities}
ORDER BY retention_priority_rank, lifetime_sales DESC NULLS LAST, customer_id
