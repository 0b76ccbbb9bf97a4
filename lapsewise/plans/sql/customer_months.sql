-- Each customer's active months.
SELECT
    customer_id,
    make_date(year(order_date), month(order_date), 1) AS order_month,
    count(DISTINCT order_id) AS monthly_orders,
    round(sum(sales), 2) AS monthly_sales,
    round(sum(profit), 2) AS monthly_profit
FROM order_lines
GROUP BY ALL
