-- Out-of-fold scores of the (four) saved runs side by side, files ordered by name.
WITH d AS (SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions WHERE starts_with(file_name, 'train_')),
i AS (SELECT *, DENSE_RANK() OVER (ORDER BY file_name) - 1 AS idx FROM d)
SELECT SK_ID_CURR, CAST(MAX(TARGET) AS DOUBLE) AS TARGET,
  MAX(PREDICTION) FILTER (WHERE idx = 0) AS target_0,
  MAX(PREDICTION) FILTER (WHERE idx = 1) AS target_1,
  MAX(PREDICTION) FILTER (WHERE idx = 2) AS target_2,
  MAX(PREDICTION) FILTER (WHERE idx = 3) AS target_3
FROM i GROUP BY SK_ID_CURR
