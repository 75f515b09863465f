WITH filled AS (
  SELECT v.role_id, v.role_title, f.client_name, f.industry, v.date_opened, p.date_filled, CAST(CASE WHEN p.date_filled - v.date_opened < 1 THEN 1 ELSE p.date_filled - v.date_opened END AS BIGINT) AS days_to_fill
  FROM vacancies v JOIN (SELECT role_id, min(stage_date) AS date_filled FROM stage_events WHERE stage = 'Placed' GROUP BY role_id) p
    ON p.role_id = v.role_id JOIN hiring_firms f ON f.client_id = v.client_id
)
SELECT count(*) AS n, CASE WHEN (count(*)) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST(sign(sum(days_to_fill)) * ((2 * 10 * abs(sum(days_to_fill)) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS mean, round(stddev_samp(days_to_fill), 1) AS std,
       CAST(min(days_to_fill) AS DOUBLE) AS min, round(quantile_cont(days_to_fill, 0.25), 1) AS p25,
       round(quantile_cont(days_to_fill, 0.5), 1) AS p50, round(quantile_cont(days_to_fill, 0.75), 1) AS p75,
       CAST(max(days_to_fill) AS DOUBLE) AS max
FROM filled
