WITH j AS (
  SELECT upper(trim(c.source_channel, ' ')) AS channel, e.candidate_id, e.stage
  FROM stage_events e JOIN candidates c ON c.candidate_id = e.candidate_id WHERE e.stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')
), g AS (
  SELECT channel, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Sourced') AS s, count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS p FROM j GROUP BY channel
), k AS (SELECT upper(channel) AS channel, max(cost_per_sourced) AS cost FROM channel_costs GROUP BY 1)
SELECT g.channel, CAST(g.s AS BIGINT) AS n_sourced, CAST(g.p AS BIGINT) AS n_placed, CASE WHEN (g.s) = 0 THEN NULL ELSE CAST((2000 * (g.p) + (g.s)) // (2 * (g.s)) AS DOUBLE) / 10 END AS placement_rate_pct,
       CAST(k.cost AS BIGINT) AS cost_per_sourced_gbp, CAST(g.s * k.cost AS BIGINT) AS total_spend_gbp,
       CASE WHEN (g.p) = 0 THEN NULL ELSE CAST((2 * (g.s * k.cost) + (g.p)) // (2 * (g.p)) AS DOUBLE) END AS cost_per_hire_gbp
FROM g JOIN k ON k.channel = g.channel
