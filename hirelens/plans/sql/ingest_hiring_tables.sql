WITH q AS (
  SELECT 'hiring_firms' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE client_name IS NULL OR industry IS NULL) AS rows_quarantined, 0 AS rows_collapsed FROM hiring_firms
  UNION ALL SELECT 'vacancies', count(*), count(*) FILTER (WHERE client_id IS NULL OR role_title IS NULL OR salary_band_min IS NULL OR salary_band_max IS NULL OR date_opened IS NULL), 0 FROM vacancies
  UNION ALL SELECT 'candidates', count(*), count(*) FILTER (WHERE source_channel IS NULL OR date_sourced IS NULL), 0 FROM candidates
  UNION ALL SELECT 'stage_events', count(*),
         count(*) FILTER (WHERE candidate_id IS NULL OR role_id IS NULL OR recruiter IS NULL OR stage IS NULL OR stage_date IS NULL OR stage NOT IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')),
         count(*) FILTER (WHERE NOT (candidate_id IS NULL OR role_id IS NULL OR recruiter IS NULL OR stage IS NULL OR stage_date IS NULL OR stage NOT IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')))
           - count(DISTINCT stage_id) FILTER (WHERE NOT (candidate_id IS NULL OR role_id IS NULL OR recruiter IS NULL OR stage IS NULL OR stage_date IS NULL OR stage NOT IN ('Sourced', 'Screened', 'Interviewed', 'Offered', 'Placed', 'Rejected')))
         FROM stage_events
  UNION ALL SELECT 'channel_costs', count(*), 0, 0 FROM channel_costs
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_quarantined AS BIGINT) AS rows_quarantined,
       CAST(rows_collapsed AS BIGINT) AS rows_collapsed, CAST(rows_read - rows_quarantined - rows_collapsed AS BIGINT) AS rows_written
FROM q
