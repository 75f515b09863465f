SELECT e.recruiter, f.industry, count(DISTINCT e.candidate_id) AS placements
FROM stage_events e JOIN vacancies v ON v.role_id = e.role_id JOIN hiring_firms f ON f.client_id = v.client_id
WHERE e.stage = 'Placed' GROUP BY 1, 2
