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
), fa AS (
  SELECT s.candidate_id, s.role_id, s.recruiter, v.salary_band_min, v.salary_band_max, f.industry
  FROM (SELECT candidate_id, role_id, recruiter FROM stage_events WHERE stage = 'Sourced'
        QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY stage_id) = 1) s
  LEFT JOIN vacancies v ON v.role_id = s.role_id LEFT JOIN hiring_firms f ON f.client_id = v.client_id
), feats AS (
  SELECT cl.candidate_id, cl.source_channel, cl.years_experience,
         CAST(cl.expected_salary - (fa.salary_band_min + fa.salary_band_max) / 2.0 AS DOUBLE) AS salary_gap, fa.recruiter,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM stage_events e WHERE e.candidate_id = cl.candidate_id AND e.stage = 'Placed') THEN 1 ELSE 0 END AS INTEGER) AS placed
  FROM clean cl LEFT JOIN fa ON fa.candidate_id = cl.candidate_id
)
SELECT * FROM feats WHERE source_channel IS NOT NULL AND years_experience IS NOT NULL AND salary_gap IS NOT NULL AND recruiter IS NOT NULL
