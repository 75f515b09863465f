WITH e AS (
  SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1
), near AS (
  SELECT e.candidate_id, e.role_id, v.role_title, bool_or(e.stage = 'Offered') AS offered,
         max(e.stage_date) FILTER (e.stage IN ('Interviewed', 'Offered')) AS last_date
  FROM e JOIN vacancies v USING (role_id) GROUP BY ALL
  HAVING bool_or(e.stage = 'Rejected') AND last_date IS NOT NULL
), found AS (
  SELECT o.role_id, n.candidate_id, bool_or(n.offered) AS offered, max(n.last_date) AS last_date
  FROM vacancies o JOIN near n ON n.role_title = o.role_title AND n.role_id <> o.role_id
  WHERE o.date_closed IS NULL
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.role_id = o.role_id AND e.stage = 'Placed')
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.role_id = o.role_id AND e.candidate_id = n.candidate_id)
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.candidate_id = n.candidate_id AND e.stage = 'Placed')
    AND EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = n.candidate_id)
  GROUP BY ALL
)
SELECT role_id, row_number() OVER (PARTITION BY role_id ORDER BY offered DESC, last_date DESC, candidate_id) AS rank, candidate_id,
       CASE WHEN offered THEN 'Offered' ELSE 'Interviewed' END AS best_stage, last_date
FROM found QUALIFY rank <= 10
