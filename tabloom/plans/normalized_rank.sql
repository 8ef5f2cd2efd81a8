-- Normalised average rank of each saved file's scores.
WITH d AS (SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions),
v AS (
  SELECT file_name, SK_ID_CURR,
    CASE WHEN starts_with(file_name, 'train_') THEN PREDICTION WHEN starts_with(file_name, 'submission_') THEN TARGET END AS value
  FROM d
)
SELECT file_name, SK_ID_CURR,
  CASE WHEN value IS NOT NULL THEN
    (RANK() OVER (PARTITION BY file_name ORDER BY value) + (COUNT(*) OVER (PARTITION BY file_name, value) - 1) / 2.0)
    / COUNT(*) OVER (PARTITION BY file_name) END AS rank_norm
FROM v
