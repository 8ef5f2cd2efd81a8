-- Pooled AUC and per-fold AUC mean and population deviation per out-of-fold file.
WITH d AS (SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions WHERE starts_with(file_name, 'train_')),
v AS (SELECT * FROM d WHERE PREDICTION IS NOT NULL AND TARGET IN (0, 1)),
f AS (
  SELECT *, ((ROW_NUMBER() OVER (PARTITION BY file_name, TARGET ORDER BY ('0x' || substr(md5('42:' || SK_ID_CURR), 1, 15))::BIGINT, SK_ID_CURR) - 1) % 5) + 1 AS fold
  FROM v
),
r AS (
  SELECT *, RANK() OVER (PARTITION BY file_name, fold ORDER BY PREDICTION) + (COUNT(*) OVER (PARTITION BY file_name, fold, PREDICTION) - 1) / 2.0 AS rk,
            RANK() OVER (PARTITION BY file_name ORDER BY PREDICTION) + (COUNT(*) OVER (PARTITION BY file_name, PREDICTION) - 1) / 2.0 AS prk
  FROM f
),
fa AS (
  SELECT file_name, fold,
    (SUM(rk) FILTER (WHERE TARGET = 1) - COUNT(*) FILTER (WHERE TARGET = 1) * (COUNT(*) FILTER (WHERE TARGET = 1) + 1) / 2.0)
      / NULLIF(COUNT(*) FILTER (WHERE TARGET = 1) * COUNT(*) FILTER (WHERE TARGET = 0), 0) AS auc
  FROM r GROUP BY file_name, fold
),
pa AS (
  SELECT file_name,
    (SUM(prk) FILTER (WHERE TARGET = 1) - COUNT(*) FILTER (WHERE TARGET = 1) * (COUNT(*) FILTER (WHERE TARGET = 1) + 1) / 2.0)
      / NULLIF(COUNT(*) FILTER (WHERE TARGET = 1) * COUNT(*) FILTER (WHERE TARGET = 0), 0) AS auc
  FROM r GROUP BY file_name
)
SELECT x.file_name, pa.auc AS pooled_auc, s.m AS fold_auc_mean, s.sd AS fold_auc_std
FROM (SELECT DISTINCT file_name FROM d) x
LEFT JOIN pa USING (file_name)
LEFT JOIN (SELECT file_name, AVG(auc) AS m, STDDEV_POP(auc) AS sd FROM fa GROUP BY file_name) s USING (file_name)
