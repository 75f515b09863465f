SELECT date_trunc('month', stage_date)::DATE AS year_month, count(DISTINCT stage_id) FILTER (WHERE stage = 'Sourced') AS sourced,
       count(DISTINCT stage_id) FILTER (WHERE stage = 'Placed') AS placed
FROM stage_events WHERE stage IN ('Sourced', 'Placed') GROUP BY 1
