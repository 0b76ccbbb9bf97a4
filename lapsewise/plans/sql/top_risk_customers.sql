-- The twenty highest scores.
FROM ${risk_indicators}
ORDER BY churn_risk_score DESC, lifetime_sales DESC NULLS FIRST, customer_id
LIMIT 20
