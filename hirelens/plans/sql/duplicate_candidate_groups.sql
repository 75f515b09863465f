WITH ev AS (SELECT DISTINCT candidate_id FROM stage_events), g AS (
  SELECT min(c.candidate_id) AS kept_id, list(c.candidate_id ORDER BY c.candidate_id) AS ids,
         count(*) AS n_records, count(ev.candidate_id) AS n_with_events
  FROM candidates c LEFT JOIN ev ON ev.candidate_id = c.candidate_id
  GROUP BY c.source_channel, c.role_applied, c.years_experience, c.expected_salary, c.date_sourced
)
SELECT kept_id, ids[2:] AS dropped_ids, n_records, n_with_events FROM g WHERE n_records >= 2
