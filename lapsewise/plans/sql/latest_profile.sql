-- Name, segment and place on each customer's latest line.
SELECT
    customer_id, customer_name, segment, region, state, city
FROM ${current_scores}
