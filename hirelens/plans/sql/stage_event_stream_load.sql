SELECT stage_id, candidate_id, role_id, recruiter, stage, stage_date, recorded_at
FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1
