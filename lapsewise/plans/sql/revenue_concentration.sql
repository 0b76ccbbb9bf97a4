-- Revenue and high-risk customers per decile of lifetime sales.
WITH placed AS (
    SELECT
        *,
        ceil(5 * (rank() OVER by_sales + count(*) OVER by_sales) / count(*) OVER ())::INT AS sales_decile
    FROM ${current_scores}
    WHERE lifetime_sales IS NOT NULL
    WINDOW by_sales AS (ORDER BY lifetime_sales)
),
deciles AS (
    SELECT
        sales_decile,
        count(*) AS total_customers,
        count(*) FILTER (churn_risk_score >= 60) AS high_risk_customers,
        sum(lifetime_sales) AS total_lifetime_sales,
        sum(if(churn_risk_score >= 60, lifetime_sales, 0)) AS revenue_at_high_risk
    FROM placed
    GROUP BY ALL
)
SELECT
    *,
    $quotient{100 * sum(total_lifetime_sales) OVER from_top; sum(total_lifetime_sales) OVER ()}
        AS cumulative_sales_pct,
    $quotient{100 * sum(revenue_at_high_risk) OVER from_top; sum(revenue_at_high_risk) OVER ()}
        AS cumulative_at_risk_pct
FROM deciles
WINDOW from_top AS (ORDER BY sales_decile DESC)
