-- Mean submission score per applicant.
SELECT SK_ID_CURR, AVG(TARGET) AS TARGET
FROM (SELECT DISTINCT file_name, SK_ID_CURR, TARGET, PREDICTION FROM run_predictions WHERE starts_with(file_name, 'submission_'))
GROUP BY SK_ID_CURR
