WITH p AS (
  SELECT c.candidate_id, v.role_id, v.date_opened
  FROM candidates c LEFT JOIN vacancies v
    ON v.date_opened <= c.date_sourced AND (v.date_closed IS NULL OR c.date_sourced <= v.date_closed)
), a AS (
  SELECT candidate_id, count(role_id) AS n, max(date_opened) AS latest FROM p GROUP BY candidate_id
)
SELECT a.candidate_id, CAST(a.n AS BIGINT) AS n_open_roles,
       (SELECT max(p.role_id) FROM p WHERE p.candidate_id = a.candidate_id AND p.date_opened = a.latest) AS latest_opened_role_id
FROM a
