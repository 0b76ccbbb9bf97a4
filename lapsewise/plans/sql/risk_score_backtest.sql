-- Lapses by score, and the quality of flagging from each score.
WITH scores AS (
    SELECT churn_risk_score, count(*) AS customer_count, count(*) FILTER (lapsed) AS lapsed_customers,
        count(*) FILTER (NOT lapsed) AS stayed
    FROM ${scores_with_outcome}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (stayed),
    $quotient{100 * lapsed_customers; customer_count} AS lapse_rate_pct,
    $quotient{100 * sum(lapsed_customers) OVER flagged; sum(customer_count) OVER flagged} AS precision_pct,
    $quotient{100 * sum(lapsed_customers) OVER flagged; sum(lapsed_customers) OVER ()} AS recall_pct,
    $quotient{100 * sum(stayed) OVER flagged; sum(stayed) OVER ()} AS false_alarm_pct
FROM scores
WINDOW flagged AS (ORDER BY churn_risk_score DESC)
