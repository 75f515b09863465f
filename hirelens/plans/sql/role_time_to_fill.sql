WITH filled AS (
  SELECT v.role_id, v.role_title, f.client_name, f.industry, v.date_opened, p.date_filled, CAST(p.date_filled - v.date_opened AS BIGINT) AS days_to_fill
  FROM vacancies v JOIN (SELECT role_id, min(stage_date) AS date_filled FROM stage_events WHERE stage = 'Placed' GROUP BY role_id) p
    ON p.role_id = v.role_id JOIN hiring_firms f ON f.client_id = v.client_id
)
SELECT role_id, role_title, client_name, industry, date_opened, date_filled, days_to_fill FROM filled
