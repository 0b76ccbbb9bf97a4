-- Each month's change in sales by kind of customer.
WITH months AS (SELECT *, coalesce(monthly_sales, 0) AS closing FROM ${customer_month_history}),
carried AS (SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, closing AS opening FROM months),
pairs AS (FROM months FULL JOIN carried USING (customer_id, order_month)),
calendar AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM months
)
SELECT
    order_month,
    coalesce(sum(opening), 0) AS opening_sales,
    coalesce(sum(closing) FILTER (first_order_month = order_month), 0) AS new_sales,
    coalesce(sum(closing) FILTER (first_order_month < order_month AND opening IS NULL), 0) AS returned_sales,
    coalesce(sum(closing - opening) FILTER (closing > opening), 0) AS growth_sales,
    coalesce(sum(closing - opening) FILTER (closing < opening), 0) AS decline_sales,
    coalesce(sum(-opening) FILTER (closing IS NULL), 0) AS lost_sales,
    coalesce(sum(closing), 0) AS closing_sales,
    count(opening) FILTER (closing IS NULL) AS lost_customers
FROM calendar LEFT JOIN pairs USING (order_month)
GROUP BY order_month
