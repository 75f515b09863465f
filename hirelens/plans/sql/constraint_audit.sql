SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'hiring_firms' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT client_id) AS violations FROM hiring_firms
UNION ALL
SELECT 'hiring_firms', 'not_null:client_name', count(*) - count(client_name) FROM hiring_firms
UNION ALL
SELECT 'hiring_firms', 'not_null:industry', count(*) - count(industry) FROM hiring_firms
UNION ALL
SELECT 'vacancies' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT role_id) AS violations FROM vacancies
UNION ALL
SELECT 'vacancies', 'not_null:client_id', count(*) - count(client_id) FROM vacancies
UNION ALL
SELECT 'vacancies', 'not_null:role_title', count(*) - count(role_title) FROM vacancies
UNION ALL
SELECT 'vacancies', 'not_null:salary_band_min', count(*) - count(salary_band_min) FROM vacancies
UNION ALL
SELECT 'vacancies', 'not_null:salary_band_max', count(*) - count(salary_band_max) FROM vacancies
UNION ALL
SELECT 'vacancies', 'not_null:date_opened', count(*) - count(date_opened) FROM vacancies
UNION ALL
SELECT 'candidates' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT candidate_id) AS violations FROM candidates
UNION ALL
SELECT 'candidates', 'not_null:source_channel', count(*) - count(source_channel) FROM candidates
UNION ALL
SELECT 'candidates', 'not_null:date_sourced', count(*) - count(date_sourced) FROM candidates
UNION ALL
SELECT 'stage_events' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT stage_id) AS violations FROM stage_events
UNION ALL
SELECT 'stage_events', 'not_null:candidate_id', count(*) - count(candidate_id) FROM stage_events
UNION ALL
SELECT 'stage_events', 'not_null:role_id', count(*) - count(role_id) FROM stage_events
UNION ALL
SELECT 'stage_events', 'not_null:recruiter', count(*) - count(recruiter) FROM stage_events
UNION ALL
SELECT 'stage_events', 'not_null:stage', count(*) - count(stage) FROM stage_events
UNION ALL
SELECT 'stage_events', 'not_null:stage_date', count(*) - count(stage_date) FROM stage_events
UNION ALL
SELECT 'stage_events', 'stage_domain', count(*) FILTER (WHERE stage IS NULL OR stage NOT IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')) FROM stage_events
UNION ALL
SELECT 'vacancies', 'fk_client', count(*) FROM vacancies v WHERE NOT EXISTS (SELECT 1 FROM hiring_firms f WHERE f.client_id = v.client_id)
UNION ALL
SELECT 'stage_events', 'fk_candidate', count(*) FROM stage_events e WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = e.candidate_id)
UNION ALL
SELECT 'stage_events', 'fk_role', count(*) FROM stage_events e WHERE NOT EXISTS (SELECT 1 FROM vacancies v WHERE v.role_id = e.role_id)
)
