SELECT CAST(date_trunc('week', stage_date) AS DATE) AS week_start, stage,
       count(DISTINCT stage_id) AS n_events, count(DISTINCT candidate_id) AS n_candidates
FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected') GROUP BY 1, 2
