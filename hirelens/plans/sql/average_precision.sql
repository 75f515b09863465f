WITH sc AS (SELECT DISTINCT * FROM placement_scores WHERE score IS NOT NULL),
latest AS (
  SELECT candidate_id, model_version, score FROM sc
  QUALIFY row_number() OVER (PARTITION BY candidate_id, model_version ORDER BY scored_at DESC, score DESC) = 1
), lab AS (
  SELECT l.model_version, l.score, CASE WHEN EXISTS (SELECT 1 FROM stage_events e WHERE e.candidate_id = l.candidate_id AND e.stage = 'Placed') THEN 1 ELSE 0 END AS label
  FROM latest l
), per AS (SELECT model_version, score, sum(label) AS pos, count(*) - sum(label) AS neg FROM lab GROUP BY 1, 2),
pts AS (
  SELECT model_version, score AS threshold, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
  FROM per WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pr AS (
  SELECT *, CAST(tp AS DOUBLE) / (tp + fp) AS precision, CASE WHEN P = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / P END AS recall FROM pts
), prf AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM pr),
best AS (
  SELECT model_version, threshold, f1 FROM prf
  QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold ASC) = 1
)
SELECT model_version, CASE WHEN any_value(P) = 0 THEN NULL ELSE sum(CAST(pos AS DOUBLE) * precision) / any_value(P) END AS avg_precision
FROM prf GROUP BY model_version
