SELECT recruiter, strftime(stage_date, '%Y-%m') AS month, count(DISTINCT candidate_id) AS placements
FROM stage_events WHERE stage = 'Placed' GROUP BY 1, 2
