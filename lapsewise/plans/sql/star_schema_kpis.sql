-- The executive KPIs over the warehouse tables.
WITH order_lines AS ${scan_orders}
FROM ${kpi_summary}
