WITH f AS (
  SELECT candidate_id, role_id, min(stage_date) FILTER (WHERE stage = 'Sourced') AS d0, min(stage_date) FILTER (WHERE stage = 'Screened') AS d1, min(stage_date) FILTER (WHERE stage = 'Interviewed') AS d2, min(stage_date) FILTER (WHERE stage = 'Offered') AS d3, min(stage_date) FILTER (WHERE stage = 'Placed') AS d4 FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed') GROUP BY candidate_id, role_id
), p AS (
  SELECT candidate_id, 'Sourced' AS from_stage, 'Screened' AS to_stage, d1 - d0 AS days FROM f WHERE d0 IS NOT NULL AND d1 IS NOT NULL
  UNION ALL SELECT candidate_id, 'Screened' AS from_stage, 'Interviewed' AS to_stage, d2 - d1 AS days FROM f WHERE d1 IS NOT NULL AND d2 IS NOT NULL
  UNION ALL SELECT candidate_id, 'Interviewed' AS from_stage, 'Offered' AS to_stage, d3 - d2 AS days FROM f WHERE d2 IS NOT NULL AND d3 IS NOT NULL
  UNION ALL SELECT candidate_id, 'Offered' AS from_stage, 'Placed' AS to_stage, d4 - d3 AS days FROM f WHERE d3 IS NOT NULL AND d4 IS NOT NULL
)
SELECT COALESCE(CASE lower(regexp_replace(c.source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(c.source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS channel, p.from_stage, any_value(p.to_stage) AS to_stage, count(*) AS n_pairs,
       CAST(median(p.days) AS DOUBLE) AS median_days, CAST(avg(p.days) AS DOUBLE) AS mean_days
FROM p JOIN candidates c ON c.candidate_id = p.candidate_id
GROUP BY 1, 2
