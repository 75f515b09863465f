WITH d AS (
  SELECT DISTINCT e.stage_id, e.stage FROM stage_events e 
), n AS (
  SELECT count(*) FILTER (WHERE stage = 'Sourced') AS sourced, count(*) FILTER (WHERE stage = 'Screened') AS screened, count(*) FILTER (WHERE stage = 'Interviewed') AS interviewed,
         count(*) FILTER (WHERE stage = 'Offered') AS offered, count(*) FILTER (WHERE stage = 'Placed') AS placed
  FROM d 
), r AS (
  SELECT *, CASE WHEN sourced = 0 THEN 0.0 ELSE CAST(placed AS DOUBLE) * 100 / sourced END AS placement_rate_pct,
         CASE WHEN sourced = 0 THEN 0.0 ELSE CAST(screened AS DOUBLE) * 100 / sourced END AS screened_rate_pct,
         CASE WHEN sourced = 0 THEN 0.0 ELSE CAST(interviewed AS DOUBLE) * 100 / sourced END AS interviewed_rate_pct,
         CASE WHEN sourced = 0 THEN 0.0 ELSE CAST(offered AS DOUBLE) * 100 / sourced END AS offer_rate_pct
  FROM n
)
SELECT CAST(sourced AS BIGINT) AS sourced, CAST(screened AS BIGINT) AS screened, CAST(interviewed AS BIGINT) AS interviewed,
       CAST(offered AS BIGINT) AS offered, CAST(placed AS BIGINT) AS placed,
       placement_rate_pct, screened_rate_pct, interviewed_rate_pct, offer_rate_pct,
       100 - screened_rate_pct AS sourced_to_screened_drop_pct,
       CASE WHEN screened = 0 THEN 0.0 ELSE CAST(screened - interviewed AS DOUBLE) * 100 / screened END AS screened_to_interviewed_drop_pct,
       CASE WHEN interviewed = 0 THEN 0.0 ELSE CAST(interviewed - offered AS DOUBLE) * 100 / interviewed END AS interviewed_to_offered_drop_pct,
       CASE WHEN offered = 0 THEN 0.0 ELSE CAST(offered - placed AS DOUBLE) * 100 / offered END AS offered_to_placed_drop_pct,
       printf('%.1f%%', COALESCE(CASE WHEN (sourced) = 0 THEN NULL ELSE CAST((2000 * (placed) + (sourced)) // (2 * (sourced)) AS DOUBLE) / 10 END, 0.0)) AS placement_rate_label
FROM r
