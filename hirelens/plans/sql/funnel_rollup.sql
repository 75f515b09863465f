WITH j AS (
  SELECT f.industry, COALESCE(CASE lower(regexp_replace(c.source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(c.source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS channel, e.candidate_id, e.stage
  FROM stage_events e JOIN candidates c ON c.candidate_id = e.candidate_id JOIN vacancies v ON v.role_id = e.role_id
       JOIN hiring_firms f ON f.client_id = v.client_id
  WHERE e.stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')
)
SELECT 'detail' AS level, industry, channel, CAST(count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced') AS BIGINT) AS n_sourced, CAST(count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS BIGINT) AS n_placed FROM j GROUP BY industry, channel
UNION ALL
SELECT 'industry', industry, NULL, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced'), count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') FROM j GROUP BY industry
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced'), count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') FROM j
