SELECT kept_id, candidate_id AS dropped_id FROM (
  SELECT candidate_id, min(candidate_id) OVER (PARTITION BY source_channel, role_applied, years_experience, expected_salary, date_sourced) AS kept_id
  FROM candidates
) WHERE candidate_id <> kept_id
