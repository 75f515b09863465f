WITH placed AS (
  SELECT role_id, min(stage_date) AS filled FROM stage_events WHERE stage = 'Placed' GROUP BY role_id
), watched AS (
  SELECT v.role_title, p.filled IS NOT NULL AS is_filled,
         greatest(1, COALESCE(p.filled, v.date_closed, DATE '2025-06-30') - v.date_opened) AS days
  FROM vacancies v LEFT JOIN placed p USING (role_id)
), times AS (
  SELECT role_title, days, count(*) AS n_filled FROM watched WHERE is_filled GROUP BY ALL
), risk AS (
  SELECT t.*, (SELECT count(*) FROM watched w WHERE w.role_title = t.role_title AND w.days >= t.days) AS n_at_risk FROM times t
)
SELECT role_title, CAST(days AS BIGINT) AS days, n_at_risk, n_filled,
       (SELECT product(1 - r.n_filled / r.n_at_risk) FROM risk r WHERE r.role_title = risk.role_title AND r.days <= risk.days) AS share_unfilled
FROM risk
