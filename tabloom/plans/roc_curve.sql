-- ROC points per out-of-fold file, one per distinct score.
WITH d AS (SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions WHERE starts_with(file_name, 'train_')),
v AS (SELECT * FROM d WHERE PREDICTION IS NOT NULL AND TARGET IN (0, 1)),
t AS (SELECT DISTINCT file_name, PREDICTION AS threshold FROM v),
tot AS (SELECT file_name, COUNT(*) FILTER (WHERE TARGET = 1) AS p, COUNT(*) FILTER (WHERE TARGET = 0) AS n FROM v GROUP BY file_name)
SELECT t.file_name, t.threshold,
  (SELECT COUNT(*) FROM v WHERE v.file_name = t.file_name AND v.PREDICTION >= t.threshold AND TARGET = 0) / NULLIF(tot.n, 0) AS fpr,
  (SELECT COUNT(*) FROM v WHERE v.file_name = t.file_name AND v.PREDICTION >= t.threshold AND TARGET = 1) / NULLIF(tot.p, 0) AS tpr
FROM t JOIN tot USING (file_name)
