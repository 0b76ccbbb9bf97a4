-- The months whose KPIs the feed changes.
WITH merged AS ${merge_order_changes},
restated AS (WITH order_lines AS (FROM merged) FROM ${monthly_kpis})
SELECT
    order_month,
    if(published.order_month IS NULL, 'inserted', if(restated.order_month IS NULL, 'deleted', 'updated')) AS change,
    restated.* EXCLUDE (order_month),
    published.active_customers AS old_active_customers,
    published.total_sales AS old_total_sales
FROM ${monthly_kpis} published FULL JOIN restated USING (order_month)
WHERE published IS DISTINCT FROM restated
