WITH e AS (
  SELECT *, list_position(['Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected'], stage) AS pos
  FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1
), entries AS (
  SELECT candidate_id, role_id, pos, stage, stage_date, recruiter FROM e WHERE pos IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY candidate_id, role_id, pos ORDER BY stage_date, stage_id) = 1
), waits AS (
  SELECT a.pos, avg((SELECT min(b.stage_date) FROM entries b WHERE b.candidate_id = a.candidate_id AND b.role_id = a.role_id AND b.pos > a.pos) - a.stage_date) AS avg_days
  FROM entries a WHERE a.pos < 6 GROUP BY a.pos
), now AS (
  SELECT * FROM entries QUALIFY max(pos) OVER (PARTITION BY candidate_id, role_id) < 5
    AND row_number() OVER (PARTITION BY candidate_id, role_id ORDER BY pos DESC) = 1
)
SELECT candidate_id, role_id, recruiter, stage, stage_date AS waiting_since, CAST(DATE '2025-06-30' - stage_date AS BIGINT) AS days_waiting, avg_days
FROM now JOIN waits USING (pos) WHERE DATE '2025-06-30' - stage_date > avg_days
