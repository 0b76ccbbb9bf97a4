-- Running sales and profit per acquired customer.
SELECT
    cohort_month, cohort_period_month, cohort_customers,
    round(sales, 2) AS period_sales,
    round(profit, 2) AS period_profit,
    $quotient{sum(sales) OVER so_far; cohort_customers} AS cumulative_sales_per_customer,
    $quotient{sum(profit) OVER so_far; cohort_customers} AS cumulative_profit_per_customer
FROM ${cohort_periods}
WINDOW so_far AS (PARTITION BY cohort_month ORDER BY cohort_period_month)
