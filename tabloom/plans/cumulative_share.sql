-- Features of each run ordered by mean importance with normalised and cumulative shares.
WITH m AS (SELECT run_name, feature, AVG(importance) AS importance FROM run_importances GROUP BY ALL)
SELECT run_name, feature,
  CAST(ROW_NUMBER() OVER (PARTITION BY run_name ORDER BY importance DESC, feature) AS INTEGER) AS position,
  importance,
  importance / NULLIF(SUM(importance) OVER (PARTITION BY run_name), 0) AS normalized_importance,
  SUM(importance) OVER (PARTITION BY run_name ORDER BY importance DESC, feature ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    / NULLIF(SUM(importance) OVER (PARTITION BY run_name), 0) AS cumulative_importance
FROM m
