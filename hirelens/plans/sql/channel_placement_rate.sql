WITH j AS (
  SELECT upper(trim(c.source_channel, ' ')) AS channel, e.candidate_id, e.stage
  FROM stage_events e JOIN candidates c ON c.candidate_id = e.candidate_id WHERE e.stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')
), g AS (
  SELECT channel, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced') AS s, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS p FROM j GROUP BY channel
)
SELECT channel, CAST(s AS BIGINT) AS total_sourced, CAST(p AS BIGINT) AS total_placed, CASE WHEN (s) = 0 THEN NULL ELSE CAST((2000 * (p) + (s)) // (2 * (s)) AS DOUBLE) / 10 END AS placement_rate_pct
FROM g WHERE s >= 1
