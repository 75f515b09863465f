WITH j AS (
  SELECT v.role_title, e.candidate_id, e.stage
  FROM stage_events e JOIN vacancies v ON v.role_id = e.role_id
  WHERE e.stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed')
), g AS (
  SELECT role_title,
         count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced') AS s,
         count(DISTINCT candidate_id) FILTER (WHERE stage = 'Screened') AS a,
         count(DISTINCT candidate_id) FILTER (WHERE stage = 'Interviewed') AS b,
         count(DISTINCT candidate_id) FILTER (WHERE stage = 'Offered') AS o,
         count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS p
  FROM j GROUP BY role_title
)
SELECT role_title, CAST(s AS BIGINT) AS sourced, CAST(a AS BIGINT) AS screened, CAST(b AS BIGINT) AS interviewed,
       CAST(o AS BIGINT) AS offered, CAST(p AS BIGINT) AS placed,
       CASE WHEN s = 0 THEN NULL ELSE CAST((2000 * p + s) // (2 * s) AS DOUBLE) / 10 END AS placement_rate_pct
FROM g
