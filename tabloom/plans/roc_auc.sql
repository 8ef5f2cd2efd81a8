-- Exact ROC AUC per out-of-fold file (Mann-Whitney with averaged ranks).
WITH d AS (SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions WHERE starts_with(file_name, 'train_')),
v AS (SELECT * FROM d WHERE PREDICTION IS NOT NULL AND TARGET IN (0, 1)),
r AS (
  SELECT *, RANK() OVER (PARTITION BY file_name ORDER BY PREDICTION) + (COUNT(*) OVER (PARTITION BY file_name, PREDICTION) - 1) / 2.0 AS rk
  FROM v
),
s AS (
  SELECT file_name, COUNT(*) FILTER (WHERE TARGET = 1) AS p, COUNT(*) FILTER (WHERE TARGET = 0) AS n,
         SUM(rk) FILTER (WHERE TARGET = 1) AS rs
  FROM r GROUP BY file_name
)
SELECT f.file_name, CAST(COALESCE(p, 0) AS BIGINT) AS n_pos, CAST(COALESCE(n, 0) AS BIGINT) AS n_neg,
  CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2.0) / (p * n) END AS auc
FROM (SELECT DISTINCT file_name FROM d) f LEFT JOIN s USING (file_name)
