WITH pe AS (
  SELECT DISTINCT e.stage_id, e.recruiter, CASE WHEN e.stage_date - v.date_opened < 1 THEN 1 ELSE e.stage_date - v.date_opened END AS d FROM stage_events e JOIN vacancies v ON v.role_id = e.role_id WHERE e.stage = 'Placed'
), a AS (SELECT recruiter, sum(d) AS ds, count(*) AS dc FROM pe GROUP BY recruiter),
r AS (SELECT recruiter, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced') AS ts, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS tp FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected') GROUP BY recruiter),
card AS (
  SELECT r.recruiter, CAST(r.ts AS BIGINT) AS total_sourced, CAST(r.tp AS BIGINT) AS total_placed, CASE WHEN (r.ts) = 0 THEN NULL ELSE CAST((2000 * (r.tp) + (r.ts)) // (2 * (r.ts)) AS DOUBLE) / 10 END AS placement_rate_pct,
         CASE WHEN (a.dc) = 0 OR (a.dc) IS NULL THEN NULL ELSE CAST(sign(a.ds) * ((2 * 10 * abs(a.ds) + (a.dc)) // (2 * (a.dc))) AS DOUBLE) / 10 END AS avg_days_to_fill
  FROM r LEFT JOIN a ON a.recruiter = r.recruiter
), c AS (SELECT * FROM card WHERE placement_rate_pct IS NOT NULL)
SELECT recruiter, placement_rate_pct, total_placed, placement_rate_pct = (SELECT max(placement_rate_pct) FROM c) AS is_best FROM c
