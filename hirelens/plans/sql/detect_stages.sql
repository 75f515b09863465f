WITH d AS (SELECT DISTINCT stage FROM stage_events WHERE stage IS NOT NULL), f AS (
  SELECT stage, CASE stage WHEN 'Sourced' THEN 1 WHEN 'Screened' THEN 2 WHEN 'Interviewed' THEN 3 WHEN 'Offered' THEN 4 ELSE 5 END AS o
  FROM d WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed')
)
SELECT stage, CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS stage_order FROM f
UNION ALL
SELECT stage, CAST(row_number() OVER (ORDER BY stage) AS INTEGER) FROM d WHERE NOT EXISTS (SELECT 1 FROM f)
