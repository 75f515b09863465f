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
), j AS (
  SELECT c.source_channel AS channel, e.candidate_id, e.stage
  FROM stage_events e JOIN clean c ON c.candidate_id = e.candidate_id WHERE e.stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')
), g AS (
  SELECT channel, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced') AS s, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Screened') AS a, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Interviewed') AS b, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Offered') AS o, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS p
  FROM j WHERE channel IS NOT NULL GROUP BY channel
)
SELECT channel AS source_channel, CAST(s AS BIGINT) AS sourced, CAST(a AS BIGINT) AS screened, CAST(b AS BIGINT) AS interviewed,
       CAST(o AS BIGINT) AS offered, CAST(p AS BIGINT) AS placed, CASE WHEN (s) = 0 THEN NULL ELSE CAST((2000 * (p) + (s)) // (2 * (s)) AS DOUBLE) / 10 END AS placement_rate_pct
FROM g
