-- The churn rules applied to a relation called features. Labels come from small lookup tables.
WITH bands (min_score, churn_risk_band, recommended_retention_action) AS (
    VALUES
        (0, 'Healthy', 'Maintain relationship'),
        (20, 'Low Risk', 'Light-touch nurture'),
        (40, 'Medium Risk', 'Monitor and re-engage'),
        (60, 'High Risk', 'Targeted retention offer'),
        (80, 'Critical Risk', 'Immediate win-back outreach')
),
statuses (min_days, inactivity_status, recency_points) AS (
    VALUES (0, 'Active', 0), (31, 'Watch', 10), (61, 'At Risk', 20), (91, 'Inactive', 30), (181, 'Churned', 40)
),
frequencies (min_orders, customer_segment, one_time_points) AS (
    VALUES (1, 'One-Time Customer', 10), (2, 'Repeat Customer', 0), (6, 'Loyal Customer', 0)
),
trends (behavior_trend, trend_points) AS (
    VALUES
        ('Recently Inactive', 15), ('Sharp Decline', 20), ('Declining', 15),
        ('Growing', 0), ('New or Reactivated', 0), ('Stable', 0)
),
measured AS (
    SELECT
        *,
        if(total_orders = 1, 90, greatest(30, round(1.5 * avg_days_between_orders)))::INT AS expected_reorder_days,
        $quotient{days_since_last_order::BIGINT; expected_reorder_days::BIGINT} AS inactivity_ratio,
        $quotient{100 * (orders_last_90_days - orders_previous_90_days); orders_previous_90_days} AS order_change_pct,
        $quotient{100 * (sales_last_90_days - sales_previous_90_days); sales_previous_90_days} AS sales_change_pct,
        $quotient{100 * (profit_last_90_days - profit_previous_90_days); profit_previous_90_days} AS profit_change_pct,
        CASE
            WHEN orders_last_90_days = 0 AND orders_previous_90_days > 0 THEN 'Recently Inactive'
            WHEN sales_previous_90_days > 0 THEN CASE
                WHEN 10 * sales_last_90_days <= 5 * sales_previous_90_days THEN 'Sharp Decline'
                WHEN 10 * sales_last_90_days <= 8 * sales_previous_90_days THEN 'Declining'
                WHEN 10 * sales_last_90_days >= 12 * sales_previous_90_days THEN 'Growing'
                ELSE 'Stable'
            END
            ELSE if(sales_previous_90_days = 0 AND sales_last_90_days > 0, 'New or Reactivated', 'Stable')
        END AS behavior_trend
    FROM features
),
scored AS (
    SELECT
        *,
        greatest(
            if(inactivity_ratio >= 1, 10, 0), if(2 * inactivity_ratio >= 3, 15, 0), if(inactivity_ratio >= 2, 25, 0)
        ) AS ratio_points,
        if(orders_last_90_days = 0, 10, 0) AS silence_points,
        if(profit_last_90_days < 0, 5, 0) AS loss_points,
        recency_points + ratio_points + trend_points + silence_points + one_time_points + loss_points
            AS churn_risk_score
    FROM measured
    JOIN trends USING (behavior_trend)
    ASOF JOIN statuses ON days_since_last_order >= min_days
    ASOF JOIN frequencies ON total_orders >= min_orders
)
SELECT
    *,
    (churn_risk_score >= 60 OR days_since_last_order > 180)::INT AS churn_flag,
    (trend_points > 0)::INT AS declining_behavior_flag
FROM scored ASOF JOIN bands ON churn_risk_score >= min_score
