WITH changes AS (
  SELECT DISTINCT * FROM candidate_updates
), last_at AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY candidate_id, changed_at ORDER BY change_id DESC) = 1
), steps AS (
  SELECT candidate_id, NULL::TIMESTAMP AS valid_from, 'upsert' AS op, source_channel, role_applied, years_experience, expected_salary, date_sourced
  FROM candidates
  UNION ALL
  SELECT candidate_id, changed_at::TIMESTAMP, op, source_channel, role_applied, years_experience, expected_salary, date_sourced FROM last_at
), periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY candidate_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM steps
)
SELECT candidate_id, row_number() OVER (PARTITION BY candidate_id ORDER BY valid_from NULLS FIRST) AS version, valid_from, valid_to,
       source_channel, role_applied, years_experience, expected_salary, date_sourced
FROM periods WHERE op = 'upsert'
