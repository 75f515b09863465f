WITH per AS (
  SELECT candidate_id, min(stage_date) FILTER (WHERE stage = 'Sourced') AS fs, bool_or(stage = 'Placed') AS placed
  FROM stage_events WHERE stage IN ('Sourced', 'Placed') GROUP BY candidate_id
), g AS (
  SELECT strftime(per.fs, '%Y-%m') AS month, upper(trim(c.source_channel, ' ')) AS channel, count(*) AS s, count(*) FILTER (WHERE per.placed) AS p
  FROM per JOIN candidates c ON c.candidate_id = per.candidate_id WHERE per.fs IS NOT NULL GROUP BY 1, 2
), k AS (SELECT upper(channel) AS channel, max(cost_per_sourced) AS cost FROM channel_costs GROUP BY 1)
SELECT g.month, g.channel, CAST(g.s AS BIGINT) AS n_sourced, CAST(g.p AS BIGINT) AS n_placed, CAST(g.s * k.cost AS BIGINT) AS total_spend_gbp,
       CASE WHEN (g.p) = 0 THEN NULL ELSE CAST((2 * (g.s * k.cost) + (g.p)) // (2 * (g.p)) AS DOUBLE) END AS cost_per_hire_gbp
FROM g JOIN k ON k.channel = g.channel
