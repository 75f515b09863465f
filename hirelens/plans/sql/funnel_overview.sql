WITH n AS (SELECT stage, count(DISTINCT candidate_id) AS n FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected') GROUP BY stage), s AS (SELECT n FROM n WHERE stage = 'Sourced')
SELECT n.stage, CAST(n.n AS BIGINT) AS n_candidates, CASE WHEN (s.n) = 0 THEN NULL ELSE CAST((2000 * (n.n) + (s.n)) // (2 * (s.n)) AS DOUBLE) / 10 END AS pct_of_sourced FROM n CROSS JOIN s
