WITH filled AS (
  SELECT v.role_id, v.role_title, f.client_name, f.industry, v.date_opened, p.date_filled, CAST(p.date_filled - v.date_opened AS BIGINT) AS days_to_fill
  FROM vacancies v JOIN (SELECT role_id, min(stage_date) AS date_filled FROM stage_events WHERE stage = 'Placed' GROUP BY role_id) p
    ON p.role_id = v.role_id JOIN hiring_firms f ON f.client_id = v.client_id
)
SELECT industry, count(*) AS roles_filled, CASE WHEN (count(*)) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST(sign(sum(days_to_fill)) * ((2 * 10 * abs(sum(days_to_fill)) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS avg_days_to_fill,
       min(days_to_fill) AS min_days, max(days_to_fill) AS max_days
FROM filled GROUP BY industry
