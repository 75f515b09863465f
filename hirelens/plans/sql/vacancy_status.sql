WITH e AS (SELECT * FROM stage_events WHERE stage IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')), r AS (
  SELECT role_id, min(stage_date) FILTER (WHERE stage = 'Placed') AS date_filled, count(DISTINCT candidate_id) AS n,
         count(DISTINCT candidate_id) FILTER (WHERE stage = 'Placed') AS p
  FROM e GROUP BY role_id
)
SELECT v.role_id, CASE WHEN r.date_filled IS NOT NULL THEN 'filled' WHEN v.date_closed IS NULL THEN 'open' ELSE 'closed_unfilled' END AS status,
       r.date_filled, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_candidates, CAST(COALESCE(r.p, 0) AS BIGINT) AS n_placed
FROM vacancies v LEFT JOIN r ON r.role_id = v.role_id
