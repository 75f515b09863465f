WITH a AS (SELECT max(stage_date) AS as_of FROM stage_events), pl AS (
  SELECT role_id, min(stage_date) AS first_placed, max(stage_date) AS last_placed FROM stage_events WHERE stage = 'Placed' GROUP BY role_id
), v AS (SELECT role_id, date_opened, date_closed, CAST(date_opened + 60 AS DATE) AS alert_date FROM vacancies)
SELECT v.role_id, v.date_opened, v.alert_date, COALESCE(pl.last_placed > v.alert_date, false) AS placed_later
FROM v CROSS JOIN a LEFT JOIN pl ON pl.role_id = v.role_id
WHERE v.alert_date <= a.as_of AND (pl.first_placed IS NULL OR pl.first_placed > v.alert_date)
  AND (v.date_closed IS NULL OR v.date_closed >= v.alert_date)
