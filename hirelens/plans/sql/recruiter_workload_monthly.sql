SELECT recruiter, strftime(stage_date, '%Y-%m') AS month, count(DISTINCT stage_id) AS n_events,
       count(DISTINCT candidate_id) AS n_candidates, count(DISTINCT role_id) AS n_roles,
       count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS n_placed
FROM stage_events GROUP BY 1, 2
