WITH n AS (SELECT stage, count(DISTINCT candidate_id) AS n FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected') GROUP BY stage), p(i, from_stage, to_stage) AS (
  VALUES (1, 'Sourced', 'Screened'), (2, 'Screened', 'Interviewed'), (3, 'Interviewed', 'Offered'), (4, 'Offered', 'Placed')
)
SELECT p.from_stage, p.to_stage, CAST(a.n AS BIGINT) AS from_count, CAST(b.n AS BIGINT) AS to_count, CASE WHEN (a.n) = 0 THEN NULL ELSE CAST((2000 * (b.n) + (a.n)) // (2 * (a.n)) AS DOUBLE) / 10 END AS step_conversion_pct
FROM p JOIN n a ON a.stage = p.from_stage JOIN n b ON b.stage = p.to_stage
