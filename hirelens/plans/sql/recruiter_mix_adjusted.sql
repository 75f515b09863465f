WITH e AS (
  SELECT * FROM stage_events QUALIFY row_number() OVER (PARTITION BY stage_id ORDER BY recorded_at) = 1
), cases AS (
  SELECT e.recruiter, e.candidate_id, lower(regexp_replace(any_value(c.source_channel), '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS channel,
         CAST(bool_or(e.stage = 'Placed') AS INT) AS placed
  FROM e JOIN candidates c USING (candidate_id) GROUP BY e.recruiter, e.candidate_id HAVING bool_or(e.stage = 'Sourced')
), expected AS (
  SELECT recruiter, placed, avg(placed) OVER (PARTITION BY channel) AS rate FROM cases
)
SELECT recruiter, count(*) AS n_sourced, CAST(sum(placed) AS BIGINT) AS n_placed, sum(rate) AS expected_placed,
       CASE WHEN sum(rate) > 0 THEN sum(placed) / sum(rate) END AS placed_ratio
FROM expected GROUP BY recruiter
