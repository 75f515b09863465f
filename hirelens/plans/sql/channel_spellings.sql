SELECT source_channel AS raw_value, COALESCE(CASE lower(regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS canonical, count(*) AS n,
       COALESCE(CASE lower(regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'linkedin' THEN 'LinkedIn' WHEN 'referral' THEN 'Referral' WHEN 'job board' THEN 'Job Board' WHEN 'agency database' THEN 'Agency Database' WHEN 'cold outreach' THEN 'Cold Outreach' END, regexp_replace(source_channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <> source_channel AS changed
FROM candidates WHERE source_channel IS NOT NULL GROUP BY source_channel
