SELECT 'candidate_id' AS column_name, 'bigint' AS dtype, CAST(count(*) - count(candidate_id) AS BIGINT) AS missing_count, CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((2000 * (count(*) - count(candidate_id)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 END AS missing_pct FROM candidates
UNION ALL
SELECT 'source_channel' AS column_name, 'string' AS dtype, CAST(count(*) - count(source_channel) AS BIGINT) AS missing_count, CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((2000 * (count(*) - count(source_channel)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 END AS missing_pct FROM candidates
UNION ALL
SELECT 'role_applied' AS column_name, 'string' AS dtype, CAST(count(*) - count(role_applied) AS BIGINT) AS missing_count, CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((2000 * (count(*) - count(role_applied)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 END AS missing_pct FROM candidates
UNION ALL
SELECT 'years_experience' AS column_name, 'bigint' AS dtype, CAST(count(*) - count(years_experience) AS BIGINT) AS missing_count, CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((2000 * (count(*) - count(years_experience)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 END AS missing_pct FROM candidates
UNION ALL
SELECT 'expected_salary' AS column_name, 'bigint' AS dtype, CAST(count(*) - count(expected_salary) AS BIGINT) AS missing_count, CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((2000 * (count(*) - count(expected_salary)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 END AS missing_pct FROM candidates
UNION ALL
SELECT 'date_sourced' AS column_name, 'date' AS dtype, CAST(count(*) - count(date_sourced) AS BIGINT) AS missing_count, CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((2000 * (count(*) - count(date_sourced)) + (count(*))) // (2 * (count(*))) AS DOUBLE) / 10 END AS missing_pct FROM candidates
