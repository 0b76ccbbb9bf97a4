-- Placed orders per UTC day and region.
SELECT
    make_timestamp(epoch_us(event_time))::DATE AS event_date, region,
    count(*) AS placed_orders, count(DISTINCT customer_id) AS buyers,
    sum(order_sales) AS placed_sales, sum(order_profit) AS placed_profit
FROM ${placed_events}
GROUP BY ALL
