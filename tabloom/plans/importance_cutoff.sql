-- Features needed per run before the cumulative importance share passes 0.99.
WITH m AS (SELECT run_name, feature, AVG(importance) AS importance FROM run_importances GROUP BY ALL),
c AS (
  SELECT run_name, ROW_NUMBER() OVER (PARTITION BY run_name ORDER BY importance DESC, feature) AS position,
    SUM(importance) OVER (PARTITION BY run_name ORDER BY importance DESC, feature ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      / NULLIF(SUM(importance) OVER (PARTITION BY run_name), 0) AS cum
  FROM m
)
SELECT run_name, 0.99 AS threshold, CAST(COUNT(*) AS BIGINT) AS n_features,
  CAST(MIN(position) FILTER (WHERE cum > 0.99) AS BIGINT) AS n_needed
FROM c GROUP BY run_name
