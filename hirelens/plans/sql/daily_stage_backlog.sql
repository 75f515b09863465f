WITH e AS (
  SELECT * FROM (SELECT *, list_position(['Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected'], stage) AS pos
                 FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1)
  WHERE pos IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(min(stage_date), max(stage_date), INTERVAL 1 DAY)) AS DATE) AS day FROM e
), standing AS (
  SELECT d.day, e.candidate_id, e.role_id, arg_max(e.stage, (e.stage_date, e.pos)) AS stage
  FROM days d JOIN e ON e.stage_date <= d.day GROUP BY ALL
), both_days AS (
  SELECT COALESCE(a.day, b.day + 1) AS day, a.stage AS now, b.stage AS before
  FROM standing a FULL JOIN standing b ON b.candidate_id = a.candidate_id AND b.role_id = a.role_id AND b.day = a.day - 1
)
SELECT d.day, s.stage, count(*) FILTER (WHERE b.now = s.stage) AS n_waiting,
       count(*) FILTER (WHERE b.now = s.stage AND b.before IS DISTINCT FROM s.stage) AS n_entered,
       count(*) FILTER (WHERE b.before = s.stage AND b.now IS DISTINCT FROM s.stage) AS n_left
FROM days d CROSS JOIN (SELECT unnest(['Sourced', 'Screened', 'Interviewed', 'Offered']) AS stage) s LEFT JOIN both_days b ON b.day = d.day
GROUP BY d.day, s.stage
