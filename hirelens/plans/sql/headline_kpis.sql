WITH filled AS (
  SELECT v.role_id, v.role_title, f.client_name, f.industry, v.date_opened, p.date_filled, CAST(CASE WHEN p.date_filled - v.date_opened < 1 THEN 1 ELSE p.date_filled - v.date_opened END AS BIGINT) AS days_to_fill
  FROM vacancies v JOIN (SELECT role_id, min(stage_date) AS date_filled FROM stage_events WHERE stage = 'Placed' GROUP BY role_id) p
    ON p.role_id = v.role_id JOIN hiring_firms f ON f.client_id = v.client_id
), k AS (
  SELECT (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage = 'Sourced') AS s,
         (SELECT count(DISTINCT candidate_id) FROM stage_events WHERE stage = 'Placed') AS p,
         (SELECT count(*) FROM vacancies v WHERE EXISTS (SELECT 1 FROM hiring_firms f WHERE f.client_id = v.client_id)) AS r,
         (SELECT count(*) FROM hiring_firms) AS c,
         (SELECT sum(days_to_fill) FROM filled) AS ds, (SELECT count(*) FROM filled) AS dc
)
SELECT CAST(s AS BIGINT) AS n_sourced, CAST(p AS BIGINT) AS n_placed, COALESCE(CASE WHEN (s) = 0 THEN NULL ELSE CAST((2000 * (p) + (s)) // (2 * (s)) AS DOUBLE) / 10 END, 0.0) AS place_rate,
       CAST(r AS BIGINT) AS n_roles, CAST(c AS BIGINT) AS n_clients, COALESCE(CASE WHEN (dc) = 0 OR (dc) IS NULL THEN NULL ELSE CAST(sign(ds) * ((2 * 10 * abs(ds) + (dc)) // (2 * (dc))) AS DOUBLE) / 10 END, 0.0) AS avg_ttf
FROM k
