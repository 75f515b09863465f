WITH c AS (
  SELECT candidate_id, COALESCE(CASE lower(regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source_channel, role_applied, years_experience, expected_salary, date_sourced
  FROM candidates
), sal AS (
  SELECT source_channel, CAST(median(expected_salary) AS DOUBLE) AS m FROM c WHERE source_channel IS NOT NULL GROUP BY source_channel
), imputed AS (
  SELECT c.candidate_id, c.source_channel, c.role_applied,
         COALESCE(CAST(c.years_experience AS DOUBLE), (SELECT CAST(median(years_experience) AS DOUBLE) FROM c)) AS years_experience,
         COALESCE(CAST(c.expected_salary AS DOUBLE),
                  CASE WHEN c.source_channel IS NULL THEN (SELECT CAST(median(expected_salary) AS DOUBLE) FROM c) ELSE sal.m END) AS expected_salary,
         c.date_sourced, c.years_experience IS NULL AS exp_imputed, c.expected_salary IS NULL AS salary_imputed
  FROM c LEFT JOIN sal ON sal.source_channel = c.source_channel
), copies AS (
  SELECT candidate_id, min(candidate_id) OVER (PARTITION BY source_channel, role_applied, years_experience, expected_salary, date_sourced) AS kept_id
  FROM imputed
), e AS (
  SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1
)
SELECT e.stage_id, COALESCE(k.kept_id, e.candidate_id) AS candidate_id, e.candidate_id AS recorded_candidate_id,
       e.role_id, e.recruiter, e.stage, e.stage_date, e.recorded_at
FROM e LEFT JOIN copies k ON k.candidate_id = e.candidate_id
