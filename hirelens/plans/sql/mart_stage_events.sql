WITH ev AS (SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1)
SELECT ev.stage_id, ev.candidate_id, ev.role_id, ev.recruiter, ev.stage, ev.stage_date, c.source_channel,
       CAST(CASE ev.stage WHEN 'Sourced' THEN 1 WHEN 'Screened' THEN 2 WHEN 'Interviewed' THEN 3 WHEN 'Offered' THEN 4
            WHEN 'Placed' THEN 5 WHEN 'Rejected' THEN 6 END AS INTEGER) AS stage_order
FROM ev JOIN candidates c ON c.candidate_id = ev.candidate_id
