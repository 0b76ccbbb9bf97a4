-- The date from which all ages are measured.
SELECT max(order_date) AS analysis_date FROM order_lines
