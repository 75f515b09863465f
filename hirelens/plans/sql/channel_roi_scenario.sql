WITH rc AS (
  SELECT candidate_id, COALESCE(CASE lower(regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS source_channel, role_applied, years_experience, expected_salary, date_sourced
  FROM candidates
), resolved AS (
  SELECT * FROM rc QUALIFY candidate_id = min(candidate_id) OVER (PARTITION BY source_channel, role_applied, years_experience, expected_salary, date_sourced)
), j AS (
  SELECT c.source_channel AS channel, e.candidate_id, e.stage
  FROM stage_events e JOIN resolved c ON c.candidate_id = e.candidate_id WHERE e.stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')
), g AS (
  SELECT channel, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced') AS s, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS p FROM j WHERE channel IS NOT NULL GROUP BY channel
), k AS (SELECT lower(regexp_replace(channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS key, max(cost_per_sourced) AS cost FROM channel_costs GROUP BY 1),
priced AS (SELECT g.*, COALESCE(k.cost, 30) AS cost FROM g LEFT JOIN k ON k.key = lower(regexp_replace(g.channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHERE g.p > 0)
SELECT channel, CAST(s AS BIGINT) AS n_sourced, CAST(p AS BIGINT) AS n_placed, CASE WHEN (s) = 0 THEN NULL ELSE CAST((2000 * (p) + (s)) // (2 * (s)) AS DOUBLE) / 10 END AS placement_rate_pct,
       CAST(cost AS BIGINT) AS cost_per_sourced_gbp, CAST(s * cost AS BIGINT) AS total_spend_gbp,
       CASE WHEN (p) = 0 THEN NULL ELSE CAST((2 * (s * cost) + (p)) // (2 * (p)) AS DOUBLE) END AS cost_per_hire_gbp
FROM priced
