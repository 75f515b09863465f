SELECT v.role_id, v.role_title, f.client_name, f.industry, v.date_opened, CAST(DATE '2025-06-30' - v.date_opened AS BIGINT) AS days_open_so_far
FROM vacancies v JOIN hiring_firms f ON f.client_id = v.client_id
WHERE v.date_closed IS NULL AND NOT EXISTS (SELECT 1 FROM stage_events e WHERE e.stage = 'Placed' AND e.role_id = v.role_id)
