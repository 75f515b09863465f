WITH per AS (
  SELECT candidate_id, min(stage_date) FILTER (WHERE stage = 'Sourced') AS first_sourced,
         bool_or(stage = 'Screened') AS a, bool_or(stage = 'Interviewed') AS b, bool_or(stage = 'Offered') AS o, bool_or(stage = 'Placed') AS p
  FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed') GROUP BY candidate_id
), g AS (
  SELECT strftime(first_sourced, '%Y-%m') AS cohort, count(*) AS s, count(*) FILTER (WHERE a) AS a, count(*) FILTER (WHERE b) AS b,
         count(*) FILTER (WHERE o) AS o, count(*) FILTER (WHERE p) AS p
  FROM per WHERE first_sourced IS NOT NULL GROUP BY 1
)
SELECT cohort, CAST(s AS BIGINT) AS sourced, CAST(a AS BIGINT) AS screened, CAST(b AS BIGINT) AS interviewed, CAST(o AS BIGINT) AS offered,
       CAST(p AS BIGINT) AS placed, CASE WHEN (s) = 0 THEN NULL ELSE CAST((2000 * (p) + (s)) // (2 * (s)) AS DOUBLE) / 10 END AS placement_rate_pct
FROM g
