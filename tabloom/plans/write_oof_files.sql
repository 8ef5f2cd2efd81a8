-- Distinct rows written per out-of-fold file.
SELECT file_name, CAST(COUNT(*) AS BIGINT) AS n_written
FROM (SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions WHERE starts_with(file_name, 'train_'))
GROUP BY file_name
