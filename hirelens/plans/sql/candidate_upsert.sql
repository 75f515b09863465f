WITH u AS (SELECT DISTINCT * FROM candidate_updates), w AS (
  SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT candidate_id, source_channel, role_applied, years_experience, expected_salary, date_sourced
FROM candidates WHERE candidate_id NOT IN (SELECT candidate_id FROM w)
UNION ALL
SELECT candidate_id, source_channel, role_applied, years_experience, expected_salary, date_sourced FROM w WHERE op = 'upsert'
