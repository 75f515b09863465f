WITH rd AS (SELECT DISTINCT recruiter, candidate_id, stage_id, stage FROM stage_events),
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
SELECT * FROM mart_rec
