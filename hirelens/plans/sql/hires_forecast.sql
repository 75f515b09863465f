WITH e AS (
  SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1
), apps AS (
  SELECT candidate_id, role_id, max(list_position(['Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed'], stage)) AS furthest,
         bool_or(stage = 'Placed') AS placed, bool_or(stage IN ('Placed', 'Rejected')) AS decided
  FROM e GROUP BY candidate_id, role_id HAVING furthest IS NOT NULL
), rates AS (
  SELECT s AS stage, COALESCE((SELECT avg(CAST(placed AS INT)) FROM apps WHERE decided AND furthest >= s), 0) AS rate FROM range(1, 5) r(s)
)
SELECT v.role_id, count(a.candidate_id) AS n_in_process, CAST(COALESCE(sum(r.rate), 0) AS DOUBLE) AS expected_hires
FROM vacancies v LEFT JOIN apps a ON a.role_id = v.role_id AND NOT a.decided LEFT JOIN rates r ON r.stage = a.furthest
WHERE v.date_closed IS NULL GROUP BY v.role_id
