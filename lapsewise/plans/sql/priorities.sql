-- Percentiles, priority score, rank and group within each scope of a relation called scoped.
WITH placed AS (
    SELECT
        *,
        if(lifetime_sales IS NULL, NULL,
            (rank() OVER by_sales + count(*) OVER by_sales) / 2 / count(lifetime_sales) OVER whole
        ) AS sales_percentile,
        if(lifetime_profit IS NULL, NULL,
            (rank() OVER by_profit + count(*) OVER by_profit) / 2 / count(lifetime_profit) OVER whole
        ) AS profit_percentile
    FROM scoped
    WINDOW
        whole AS (PARTITION BY scope),
        by_sales AS (PARTITION BY scope ORDER BY lifetime_sales NULLS LAST),
        by_profit AS (PARTITION BY scope ORDER BY lifetime_profit NULLS LAST)
),
weighted AS (
    SELECT
        *,
        round_even(100 * (
            churn_risk_score * 0.55::DOUBLE + coalesce(sales_percentile, 0) * 30 + coalesce(profit_percentile, 0) * 15
        ), 0) / 100 AS retention_priority_score
    FROM placed
),
ranked AS (
    SELECT
        *,
        (dense_rank() OVER (PARTITION BY scope ORDER BY retention_priority_score DESC))::INT AS retention_priority_rank
    FROM weighted
)
SELECT
    *,
    if(retention_priority_rank <= 25, 'Top 25', if(retention_priority_rank <= 75, 'Next 50', 'Long Tail'))
        AS priority_group
FROM ranked
