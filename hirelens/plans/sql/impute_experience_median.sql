SELECT candidate_id,
       COALESCE(CAST(years_experience AS DOUBLE), (SELECT CAST(median(years_experience) AS DOUBLE) FROM candidates)) AS years_experience,
       years_experience IS NULL AS exp_imputed
FROM candidates
