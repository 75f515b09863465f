SELECT candidate_id, (upper(substr(trim(source_channel, ' '), 1, 1)) || lower(substr(trim(source_channel, ' '), 2))) AS source_channel, role_applied, years_experience, expected_salary, date_sourced
FROM candidates
