-- Features past a cumulative importance share of 0.99 per run.
WITH m AS (SELECT run_name, feature, AVG(importance) AS importance FROM run_importances GROUP BY ALL),
c AS (
  SELECT run_name, feature,
    SUM(importance) OVER (PARTITION BY run_name ORDER BY importance DESC, feature ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      / NULLIF(SUM(importance) OVER (PARTITION BY run_name), 0) AS cumulative_importance
  FROM m
)
SELECT * FROM c WHERE cumulative_importance > 0.99
