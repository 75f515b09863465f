WITH fa AS (
  SELECT s.candidate_id, s.role_id, s.recruiter, v.salary_band_min, v.salary_band_max, f.industry
  FROM (SELECT candidate_id, role_id, recruiter FROM stage_events WHERE stage = 'Sourced'
        QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY stage_id) = 1) s
  LEFT JOIN vacancies v ON v.role_id = s.role_id LEFT JOIN hiring_firms f ON f.client_id = v.client_id
)
SELECT * FROM fa
