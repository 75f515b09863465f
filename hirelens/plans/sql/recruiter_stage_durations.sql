WITH ev AS (
  SELECT candidate_id, role_id, stage, stage_date, recruiter, stage_id
  FROM stage_events
  WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed')
), firsts AS (
  SELECT candidate_id, role_id, stage, stage_date AS d, recruiter AS r
  FROM ev
  QUALIFY row_number() OVER (PARTITION BY candidate_id, role_id, stage ORDER BY stage_date, stage_id) = 1
), pairs AS (
  SELECT * FROM (VALUES ('Sourced', 'Screened'), ('Screened', 'Interviewed'), ('Interviewed', 'Offered'),
                        ('Offered', 'Placed')) p(from_stage, to_stage)
), steps AS (
  SELECT b.r AS recruiter, p.from_stage, p.to_stage, datediff('day', a.d, b.d) AS days
  FROM pairs p
  JOIN firsts a ON a.stage = p.from_stage
  JOIN firsts b ON b.stage = p.to_stage AND b.candidate_id = a.candidate_id AND b.role_id = a.role_id
)
SELECT recruiter, from_stage, to_stage, CAST(count(*) AS BIGINT) AS n_pairs,
       CAST(median(days) AS DOUBLE) AS median_days, CAST(avg(days) AS DOUBLE) AS mean_days
FROM steps
GROUP BY recruiter, from_stage, to_stage
