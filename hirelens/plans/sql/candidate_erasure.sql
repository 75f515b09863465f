WITH gone AS (
  SELECT candidate_id FROM candidate_updates GROUP BY candidate_id HAVING arg_max(op, (changed_at, change_id)) = 'delete'
), rows_about AS (
  SELECT 'candidates' AS table_name, candidate_id FROM candidates
  UNION ALL SELECT 'stage_events', candidate_id FROM stage_events
  UNION ALL SELECT 'candidate_updates', candidate_id FROM candidate_updates
  UNION ALL SELECT 'placement_scores', candidate_id FROM placement_scores
)
SELECT table_name, count(*) AS rows_read, count(g.candidate_id) AS rows_erased, count(*) - count(g.candidate_id) AS rows_kept
FROM rows_about r LEFT JOIN gone g USING (candidate_id) GROUP BY table_name
