SELECT candidate_id, source_channel, role_applied, years_experience, expected_salary, date_sourced
FROM candidates
QUALIFY candidate_id = min(candidate_id) OVER (PARTITION BY source_channel, role_applied, years_experience, expected_salary, date_sourced)
