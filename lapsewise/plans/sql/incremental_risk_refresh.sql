-- Risk results before and after the feed.
WITH merged AS ${merge_order_changes},
refreshed AS (WITH order_lines AS (FROM merged) FROM ${current_scores})
SELECT
    customer_id,
    CASE
        WHEN stored.customer_id IS NULL THEN 'inserted'
        WHEN refreshed.customer_id IS NULL THEN 'deleted'
        ELSE if(stored.churn_risk_score = refreshed.churn_risk_score, 'same_score', 'rescored')
    END AS change,
    stored.churn_risk_score AS old_score, stored.churn_risk_band AS old_band,
    refreshed.analysis_date, refreshed.days_since_last_order, refreshed.total_orders, refreshed.lifetime_sales,
    refreshed.churn_risk_score, refreshed.churn_risk_band
FROM ${current_scores} stored FULL JOIN refreshed USING (customer_id)
