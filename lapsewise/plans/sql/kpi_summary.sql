-- The executive KPIs over all customers.
WITH scored AS ${current_scores}
FROM ${kpis}
