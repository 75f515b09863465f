WITH n AS (SELECT stage, count(DISTINCT candidate_id) AS n FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected') GROUP BY stage), s(stage, o) AS (
  VALUES ('Sourced', 1), ('Screened', 2), ('Interviewed', 3), ('Offered', 4), ('Placed', 5)
), x AS (SELECT s.stage, s.o, COALESCE(n.n, 0) AS c FROM s LEFT JOIN n ON n.stage = s.stage)
SELECT x.stage, CAST(x.c AS BIGINT) AS candidates, CASE WHEN (src.c) = 0 THEN NULL ELSE CAST((2000 * (x.c) + (src.c)) // (2 * (src.c)) AS DOUBLE) / 10 END AS pct_of_sourced,
       CASE WHEN x.o = 1 THEN 100.0 ELSE CASE WHEN (prev.c) = 0 THEN NULL ELSE CAST((2000 * (x.c) + (prev.c)) // (2 * (prev.c)) AS DOUBLE) / 10 END END AS step_conversion
FROM x JOIN x src ON src.o = 1 LEFT JOIN x prev ON prev.o = x.o - 1
