-- Customer measures for each row of probes(customer_id, analysis_date), from the lines up to that date.
WITH seen AS (
    SELECT
        *,
        analysis_date - order_date AS age,
        order_date - lag(order_date) OVER (
            PARTITION BY customer_id, analysis_date ORDER BY order_date, order_id
        ) AS gap,
        row_number() OVER (
            PARTITION BY customer_id, analysis_date
            ORDER BY order_date DESC, order_id DESC, segment, region, state, city, customer_name
        ) = 1 AS is_latest
    FROM probes JOIN order_lines USING (customer_id)
    WHERE order_date <= analysis_date
)
SELECT
    customer_id,
    analysis_date,
    min(customer_name) FILTER (is_latest) AS customer_name,
    min(segment) FILTER (is_latest) AS segment,
    min(region) FILTER (is_latest) AS region,
    min(state) FILTER (is_latest) AS state,
    min(city) FILTER (is_latest) AS city,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    (max(age) - min(age))::INT AS customer_lifespan_days,
    min(age)::INT AS days_since_last_order,
    coalesce($quotient{sum(gap); count(gap)}, 90) AS avg_days_between_orders,
    count(DISTINCT age) AS active_order_days,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (age <= 90) AS orders_last_90_days,
    count(DISTINCT order_id) FILTER (age BETWEEN 91 AND 180) AS orders_previous_90_days,
    count(DISTINCT order_id) FILTER (age <= 365) AS orders_last_12_months,
    round(sum(sales), 2) AS lifetime_sales,
    round(sum(if(age <= 90, sales, 0)), 2) AS sales_last_90_days,
    round(sum(if(age BETWEEN 91 AND 180, sales, 0)), 2) AS sales_previous_90_days,
    round(sum(if(age <= 365, sales, 0)), 2) AS sales_last_12_months,
    round(sum(profit), 2) AS lifetime_profit,
    round(sum(if(age <= 90, profit, 0)), 2) AS profit_last_90_days,
    round(sum(if(age BETWEEN 91 AND 180, profit, 0)), 2) AS profit_previous_90_days,
    $quotient{sum(sales); count(sales)} AS avg_line_sales,
    $quotient{sum(sales); total_orders} AS avg_order_value,
    $quotient{100 * sum(profit); sum(sales)} AS profit_margin_pct
FROM seen
GROUP BY customer_id, analysis_date
