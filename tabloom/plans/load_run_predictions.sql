-- Saved prediction files with kind, run name, encoded score, write minute and size.
WITH f AS (
  SELECT file_name, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT SK_ID_CURR) AS BIGINT) AS n_applicants
  FROM run_predictions GROUP BY file_name
), p AS (
  SELECT *,
    CASE WHEN starts_with(file_name, 'train_') THEN 'oof' WHEN starts_with(file_name, 'submission_') THEN 'test' END AS kind,
    CASE WHEN starts_with(file_name, 'train_') THEN NULLIF(regexp_extract(file_name, '^train_(.+)-oof_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 1), '')
         WHEN starts_with(file_name, 'submission_') THEN NULLIF(regexp_extract(file_name, '^submission_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 1), '') END AS run,
    CASE WHEN starts_with(file_name, 'train_') THEN NULLIF(regexp_extract(file_name, '^train_(.+)-oof_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 2), '')
         WHEN starts_with(file_name, 'submission_') THEN NULLIF(regexp_extract(file_name, '^submission_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 2), '') END AS digits,
    CASE WHEN starts_with(file_name, 'train_') THEN NULLIF(regexp_extract(file_name, '^train_(.+)-oof_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 3), '')
         WHEN starts_with(file_name, 'submission_') THEN NULLIF(regexp_extract(file_name, '^submission_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 3), '') END AS stamp
  FROM f
)
SELECT file_name, kind, run AS run_name, TRY_CAST('0.' || substr(digits, 2) AS DOUBLE) AS score,
  try_strptime(stamp, '%Y-%m-%d-%H-%M') AS written_at, n_rows, n_applicants
FROM p
