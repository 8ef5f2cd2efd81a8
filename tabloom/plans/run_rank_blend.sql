-- Mean normalised rank per applicant over all submission files.
WITH d AS (SELECT DISTINCT file_name, SK_ID_CURR, TARGET FROM run_predictions WHERE starts_with(file_name, 'submission_')),
r AS (
  SELECT file_name, SK_ID_CURR,
    CASE WHEN TARGET IS NOT NULL THEN
      (RANK() OVER (PARTITION BY file_name ORDER BY TARGET) + (COUNT(*) OVER (PARTITION BY file_name, TARGET) - 1) / 2.0)
      / COUNT(*) OVER (PARTITION BY file_name) END AS rank_norm
  FROM d
)
SELECT SK_ID_CURR, AVG(rank_norm) AS TARGET FROM r GROUP BY SK_ID_CURR
