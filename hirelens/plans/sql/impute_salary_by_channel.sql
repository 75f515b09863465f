WITH c AS (
  SELECT candidate_id, COALESCE(CASE lower(regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS channel, expected_salary FROM candidates
), m AS (
  SELECT channel, CAST(median(expected_salary) AS DOUBLE) AS med FROM c WHERE channel IS NOT NULL GROUP BY channel
)
SELECT c.candidate_id, c.channel,
       COALESCE(CAST(c.expected_salary AS DOUBLE),
                CASE WHEN c.channel IS NULL THEN (SELECT CAST(median(expected_salary) AS DOUBLE) FROM c) ELSE m.med END) AS expected_salary,
       c.expected_salary IS NULL AS salary_imputed
FROM c LEFT JOIN m ON m.channel = c.channel
