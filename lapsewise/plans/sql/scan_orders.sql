-- Order lines from the warehouse tables. Doubles pass through text, which is their shortest decimal form.
WITH priced AS (
    SELECT
        l_orderkey,
        try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2))
            * (1 - try_cast(l_discount::VARCHAR AS DECIMAL(3, 2))) AS revenue,
        try_cast(l_quantity::VARCHAR AS DECIMAL(6, 2)) * try_cast(p_retailprice::VARCHAR AS DECIMAL(10, 2)) AS cost
    FROM lineitem JOIN part ON p_partkey = l_partkey
)
SELECT
    o_custkey AS customer_id, c_name AS customer_name, o_orderkey AS order_id, o_orderdate::DATE AS order_date,
    revenue::DECIMAL(18, 4) AS sales, (revenue - cost)::DECIMAL(18, 4) AS profit,
    c_mktsegment AS segment, r_name AS region, n_name AS state, n_name || '-' || o_orderkey % 7 AS city
FROM priced
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
WHERE o_orderdate IS NOT NULL
