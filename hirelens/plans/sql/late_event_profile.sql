WITH e AS (
  SELECT stage, stage_id, (DATE '1970-01-01' + CAST(floor(epoch_us(recorded_at) / 86400000000) AS INTEGER)) - stage_date AS lag_days
  FROM stage_events
), b AS (
  SELECT *, CASE WHEN lag_days <= 1 THEN '0-1' WHEN lag_days <= 6 THEN '2-6' WHEN lag_days <= 30 THEN '7-30' ELSE '31+' END AS band FROM e
)
SELECT stage, band, count(*) AS deliveries, count(DISTINCT stage_id) AS events, CAST(max(lag_days) AS BIGINT) AS max_lag_days
FROM b GROUP BY stage, band
