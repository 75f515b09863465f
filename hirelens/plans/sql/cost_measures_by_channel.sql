WITH mj AS (
  SELECT (upper(substr(trim(c.source_channel, ' '), 1, 1)) || lower(substr(trim(c.source_channel, ' '), 2))) AS ch, e.candidate_id, e.stage
  FROM (SELECT DISTINCT stage_id, candidate_id, stage FROM stage_events) e JOIN candidates c ON c.candidate_id = e.candidate_id
), mg AS (
  SELECT ch, count(DISTINCT candidate_id) AS ts, count(*) FILTER (WHERE stage = 'Screened') AS a, count(*) FILTER (WHERE stage = 'Interviewed') AS b, count(*) FILTER (WHERE stage = 'Offered') AS o, count(*) FILTER (WHERE stage = 'Placed') AS p
  FROM mj GROUP BY ch
), mk AS (SELECT lower(regexp_replace(channel, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS key, max(cost_per_sourced) AS cost FROM channel_costs GROUP BY 1),
mart_roi AS (
  SELECT mg.ch AS source_channel, CAST(ts AS BIGINT) AS total_sourced, CAST(a AS BIGINT) AS screened, CAST(b AS BIGINT) AS interviewed,
         CAST(o AS BIGINT) AS offered, CAST(p AS BIGINT) AS placed, CAST(mk.cost AS BIGINT) AS cost_per_sourced,
         CAST(ts * mk.cost AS BIGINT) AS total_sourcing_cost,
         CASE WHEN p = 0 OR mk.cost IS NULL THEN NULL ELSE CAST((200 * ts * mk.cost + p) // (2 * p) AS DOUBLE) / 100 END AS cost_per_hire,
         CASE WHEN (ts) = 0 THEN NULL ELSE CAST((2000 * (a) + (ts)) // (2 * (ts)) AS DOUBLE) / 10 END AS screened_rate, CASE WHEN (ts) = 0 THEN NULL ELSE CAST((2000 * (b) + (ts)) // (2 * (ts)) AS DOUBLE) / 10 END AS interviewed_rate, CASE WHEN (ts) = 0 THEN NULL ELSE CAST((2000 * (o) + (ts)) // (2 * (ts)) AS DOUBLE) / 10 END AS offered_rate, CASE WHEN (ts) = 0 THEN NULL ELSE CAST((2000 * (p) + (ts)) // (2 * (ts)) AS DOUBLE) / 10 END AS placement_rate
  FROM mg LEFT JOIN mk ON mk.key = lower(regexp_replace(mg.ch, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
), rows AS (
  SELECT source_channel, CAST(COALESCE(sum(total_sourcing_cost), 0) AS BIGINT) AS tc, CAST(sum(placed) AS BIGINT) AS pl FROM mart_roi GROUP BY source_channel
  UNION ALL
  SELECT NULL, CAST(COALESCE(sum(total_sourcing_cost), 0) AS BIGINT), CAST(COALESCE(sum(placed), 0) AS BIGINT) FROM mart_roi
), m AS (SELECT avg(cost_per_hire) AS mean_cph FROM mart_roi)
SELECT source_channel, tc AS total_sourcing_cost, pl AS placed,
       CASE WHEN pl = 0 THEN NULL ELSE CAST(tc AS DOUBLE) / pl END AS cost_per_hire,
       CASE WHEN pl = 0 THEN NULL ELSE '£' || format('{:,}', CAST((2 * tc + pl) // (2 * pl) AS BIGINT)) END AS cost_per_hire_label,
       CASE WHEN pl = 0 OR tc = 0 THEN NULL ELSE m.mean_cph / (CAST(tc AS DOUBLE) / pl) END AS roi_index
FROM rows CROSS JOIN m
