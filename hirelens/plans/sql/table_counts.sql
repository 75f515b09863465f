SELECT 'hiring_firms' AS table_name, count(*) AS n_rows FROM hiring_firms
UNION ALL
SELECT 'vacancies' AS table_name, count(*) AS n_rows FROM vacancies
UNION ALL
SELECT 'candidates' AS table_name, count(*) AS n_rows FROM candidates
UNION ALL
SELECT 'stage_events' AS table_name, count(*) AS n_rows FROM stage_events
UNION ALL
SELECT 'channel_costs' AS table_name, count(*) AS n_rows FROM channel_costs
UNION ALL
SELECT 'candidate_updates' AS table_name, count(*) AS n_rows FROM candidate_updates
UNION ALL
SELECT 'placement_scores' AS table_name, count(*) AS n_rows FROM placement_scores
