WITH ev AS (SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1), r AS (
  SELECT v.role_id, v.role_title, v.date_opened, f.industry FROM vacancies v JOIN hiring_firms f ON f.client_id = v.client_id
)
SELECT ev.stage_id, ev.candidate_id, ev.role_id, ev.recruiter, ev.stage, ev.stage_date, c.source_channel, r.role_title, r.date_opened, r.industry
FROM ev LEFT JOIN candidates c ON c.candidate_id = ev.candidate_id LEFT JOIN r ON r.role_id = ev.role_id
