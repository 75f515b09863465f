WITH mf0 AS (
  SELECT stage, count(DISTINCT stage_id) AS c,
         CASE stage WHEN 'Sourced' THEN 1 WHEN 'Screened' THEN 2 WHEN 'Interviewed' THEN 3 WHEN 'Offered' THEN 4 ELSE 5 END AS o
  FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed') GROUP BY stage
), mart_funnel AS (
  SELECT stage, CAST(c AS BIGINT) AS candidate_count, CAST(o AS INTEGER) AS stage_order,
         CASE WHEN (lag(c) OVER (ORDER BY o)) = 0 OR (lag(c) OVER (ORDER BY o)) IS NULL THEN NULL ELSE CAST(sign((lag(c) OVER (ORDER BY o) - c)) * ((2 * 1000 * abs((lag(c) OVER (ORDER BY o) - c)) + (lag(c) OVER (ORDER BY o))) // (2 * (lag(c) OVER (ORDER BY o)))) AS DOUBLE) / 10 END AS drop_off_pct
  FROM mf0
)
SELECT * FROM mart_funnel
