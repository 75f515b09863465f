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
), mf0 AS (
  SELECT stage, count(DISTINCT stage_id) AS c,
         CASE stage WHEN 'Sourced' THEN 1 WHEN 'Screened' THEN 2 WHEN 'Interviewed' THEN 3 WHEN 'Offered' THEN 4 ELSE 5 END AS o
  FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed') GROUP BY stage
), mart_funnel AS (
  SELECT stage, CAST(c AS BIGINT) AS candidate_count, CAST(o AS INTEGER) AS stage_order,
         CASE WHEN (lag(c) OVER (ORDER BY o)) = 0 OR (lag(c) OVER (ORDER BY o)) IS NULL THEN NULL ELSE CAST(sign((lag(c) OVER (ORDER BY o) - c)) * ((2 * 1000 * abs((lag(c) OVER (ORDER BY o) - c)) + (lag(c) OVER (ORDER BY o))) // (2 * (lag(c) OVER (ORDER BY o)))) AS DOUBLE) / 10 END AS drop_off_pct
  FROM mf0
), rd AS (SELECT DISTINCT recruiter, candidate_id, stage_id, stage FROM stage_events),
rc AS (
  SELECT recruiter, count(DISTINCT candidate_id) AS tc, count(*) FILTER (WHERE stage = 'Placed') AS pl, count(*) FILTER (WHERE stage = 'Screened') AS sc, count(*) FILTER (WHERE stage = 'Interviewed') AS iv FROM rd GROUP BY recruiter
), sp AS (
  SELECT recruiter, role_id, max(stage_date) FILTER (WHERE stage = 'Placed') - min(stage_date) FILTER (WHERE stage = 'Sourced') AS days
  FROM stage_events GROUP BY recruiter, role_id HAVING max(stage_date) FILTER (WHERE stage = 'Placed') IS NOT NULL
), sd AS (SELECT recruiter, sum(days) AS ds, count(days) AS dc FROM sp GROUP BY recruiter),
mart_rec AS (
  SELECT rc.recruiter, CAST(tc AS BIGINT) AS total_candidates, CAST(pl AS BIGINT) AS placements, CAST(sc AS BIGINT) AS screened,
         CAST(iv AS BIGINT) AS interviewed, CASE WHEN (tc) = 0 THEN NULL ELSE CAST((2000 * (pl) + (tc)) // (2 * (tc)) AS DOUBLE) / 10 END AS placement_rate_pct, CASE WHEN (sd.dc) = 0 OR (sd.dc) IS NULL THEN NULL ELSE CAST(sign(sd.ds) * ((2 * 10 * abs(sd.ds) + (sd.dc)) // (2 * (sd.dc))) AS DOUBLE) / 10 END AS avg_days_to_fill
  FROM rc LEFT JOIN sd ON sd.recruiter = rc.recruiter
)
SELECT (SELECT avg(avg_days_to_fill) FROM mart_rec) AS avg_days_to_fill,
       (SELECT source_channel FROM mart_roi ORDER BY cost_per_hire ASC NULLS LAST, source_channel LIMIT 1) AS best_channel,
       (SELECT stage FROM mart_funnel ORDER BY drop_off_pct DESC NULLS LAST, stage LIMIT 1) AS worst_drop_stage
