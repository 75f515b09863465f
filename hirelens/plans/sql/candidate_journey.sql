SELECT candidate_id,
       CASE max(CASE stage WHEN 'Sourced' THEN 1 WHEN 'Screened' THEN 2 WHEN 'Interviewed' THEN 3 WHEN 'Offered' THEN 4 WHEN 'Placed' THEN 5 END)
         WHEN 1 THEN 'Sourced' WHEN 2 THEN 'Screened' WHEN 3 THEN 'Interviewed' WHEN 4 THEN 'Offered' WHEN 5 THEN 'Placed' END AS furthest_stage,
       bool_or(stage = 'Placed') AS placed, bool_or(stage = 'Rejected') AS rejected,
       count(DISTINCT role_id) AS n_roles, count(DISTINCT recruiter) AS n_recruiters,
       min(stage_date) AS first_date, max(stage_date) AS last_date, CAST(max(stage_date) - min(stage_date) AS BIGINT) AS days_in_process
FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected') GROUP BY candidate_id
