WITH e AS (
  SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1
), firsts AS (
  SELECT candidate_id, stage, date_trunc('week', min(stage_date))::DATE AS week_start
  FROM e WHERE stage IN ('Sourced', 'Placed') GROUP BY candidate_id, stage
), counts AS (
  SELECT f.week_start, upper(trim(c.source_channel, ' ')) AS channel,
         count(*) FILTER (WHERE stage = 'Sourced') AS n_sourced, count(*) FILTER (WHERE stage = 'Placed') AS n_placed
  FROM firsts f JOIN candidates c USING (candidate_id) GROUP BY ALL
)
SELECT n.week_start, n.channel, n.n_sourced, n.n_placed, n.n_sourced * k.cost_per_sourced AS total_spend_gbp,
       CASE WHEN n.n_placed > 0 THEN CAST((2 * n.n_sourced * k.cost_per_sourced + n.n_placed) // (2 * n.n_placed) AS DOUBLE) END AS cost_per_hire_gbp
FROM counts n JOIN channel_costs k ON upper(k.channel) = n.channel
