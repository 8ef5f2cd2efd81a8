-- Difference in AUC of every two out-of-fold files on their shared applicants, with its standard error.
WITH f AS (SELECT DISTINCT file_name FROM run_predictions WHERE starts_with(file_name, 'train_')),
d AS (
  SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions
  WHERE starts_with(file_name, 'train_') AND PREDICTION IS NOT NULL AND TARGET IN (0, 1)
),
p AS (
  SELECT a.file_name AS file_a, b.file_name AS file_b, a.PREDICTION AS a, b.PREDICTION AS b, GREATEST(a.TARGET, b.TARGET) AS y
  FROM d a JOIN d b ON a.SK_ID_CURR = b.SK_ID_CURR AND a.file_name < b.file_name
),
-- Each applicant against all of the other class.
s AS (
  SELECT x.file_a, x.file_b, x.y,
    AVG(CASE WHEN x.a = o.a THEN 0.5 WHEN (x.a > o.a) = (x.y = 1) THEN 1 ELSE 0 END) AS pa,
    AVG(CASE WHEN x.b = o.b THEN 0.5 WHEN (x.b > o.b) = (x.y = 1) THEN 1 ELSE 0 END) AS pb
  FROM (SELECT *, ROW_NUMBER() OVER () AS i FROM p) x JOIN p o ON x.file_a = o.file_a AND x.file_b = o.file_b AND x.y <> o.y
  GROUP BY x.file_a, x.file_b, x.y, x.i
),
n AS (SELECT file_a, file_b, COUNT(*) FILTER (WHERE y = 1) AS n_pos, COUNT(*) FILTER (WHERE y = 0) AS n_neg FROM p GROUP BY ALL),
e AS (
  SELECT file_a, file_b, AVG(pa) FILTER (WHERE y = 1) AS auc_a, AVG(pb) FILTER (WHERE y = 1) AS auc_b,
    VAR_SAMP(pa - pb) FILTER (WHERE y = 1) AS vp, VAR_SAMP(pa - pb) FILTER (WHERE y = 0) AS vn
  FROM s GROUP BY ALL
),
r AS (
  SELECT a.file_name AS file_a, b.file_name AS file_b, COALESCE(n_pos, 0) AS n_pos, COALESCE(n_neg, 0) AS n_neg,
    auc_a, auc_b, auc_a - auc_b AS auc_diff, SQRT(vp / n_pos + vn / n_neg) AS std_error
  FROM f a JOIN f b ON a.file_name < b.file_name
  LEFT JOIN n ON n.file_a = a.file_name AND n.file_b = b.file_name
  LEFT JOIN e ON e.file_a = a.file_name AND e.file_b = b.file_name
)
SELECT *, auc_diff / NULLIF(std_error, 0) AS z FROM r
