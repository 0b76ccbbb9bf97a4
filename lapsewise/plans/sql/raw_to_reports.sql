-- The segment summary over the cleaned raw rows.
WITH order_lines AS ${clean_orders}
FROM ${segment_summary}
