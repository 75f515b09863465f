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
), cells AS (
  SELECT b.model_version, a.actual, p.predicted FROM best b CROSS JOIN (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
), cnt AS (
  SELECT lab.model_version, lab.label AS actual, CASE WHEN lab.score >= best.threshold THEN 1 ELSE 0 END AS predicted, count(*) AS n
  FROM lab JOIN best ON best.model_version = lab.model_version GROUP BY 1, 2, 3
), cm AS (
  SELECT cells.model_version, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted, CAST(COALESCE(cnt.n, 0) AS BIGINT) AS n
  FROM cells LEFT JOIN cnt ON cnt.model_version = cells.model_version AND cnt.actual = cells.actual AND cnt.predicted = cells.predicted
), w AS (
  SELECT model_version,
         sum(n) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, sum(n) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
         sum(n) FILTER (WHERE actual = 0 AND predicted = 1) AS fp, sum(n) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
  FROM cm GROUP BY model_version
), m AS (
  SELECT model_version,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / (tn + fp) END AS r0,
         tp + fn AS s1, tn + fp AS s0, tp + tn AS correct, tp + fn + fp + tn AS total
  FROM w
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
         CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0 FROM m
)
SELECT model_version, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1_1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, CASE WHEN total = 0 THEN 0.0 ELSE CAST(correct AS DOUBLE) / total END, CAST(total AS BIGINT) FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / total, (r0 * s0 + r1 * s1) / total, (f1_0 * s0 + f1_1 * s1) / total, CAST(total AS BIGINT) FROM f
