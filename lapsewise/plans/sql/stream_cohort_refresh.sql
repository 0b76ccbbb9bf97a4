-- Cohort retention once all events are in.
WITH merged AS ${merge_order_changes}
FROM (WITH order_lines AS (FROM merged) FROM ${monthly_retention})
