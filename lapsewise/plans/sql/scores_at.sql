-- Measures and risk results for each row of probes(customer_id, analysis_date).
WITH features AS ${features_at}
FROM ${score_features}
