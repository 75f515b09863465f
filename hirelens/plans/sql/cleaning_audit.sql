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
), clean AS (
  SELECT * FROM imputed QUALIFY candidate_id = min(candidate_id) OVER (PARTITION BY source_channel, role_applied, years_experience, expected_salary, date_sourced)
), n AS (SELECT count(*) AS n FROM candidates), a AS (
  SELECT 'inconsistent channel' AS issue, (SELECT count(*) FROM candidates WHERE source_channel IS NOT NULL AND COALESCE(CASE lower(regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> source_channel) AS k, 'normalised' AS action
  UNION ALL SELECT 'missing years_experience', (SELECT count(*) FROM candidates WHERE years_experience IS NULL), 'imputed median'
  UNION ALL SELECT 'missing expected_salary', (SELECT count(*) FROM candidates WHERE expected_salary IS NULL), 'imputed channel median'
  UNION ALL SELECT 'duplicate records', (SELECT count(*) FROM candidates) - (SELECT count(*) FROM clean), 'dropped'
)
SELECT issue, CAST(k AS BIGINT) AS rows_affected, CASE WHEN (n) = 0 THEN NULL ELSE CAST((2000 * (k) + (n)) // (2 * (n)) AS DOUBLE) / 10 END AS pct_of_rows, action FROM a CROSS JOIN n
