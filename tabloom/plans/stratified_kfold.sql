-- Stratified seeded five-fold assignment of train applicants.
SELECT SK_ID_CURR, TARGET,
  CAST(((ROW_NUMBER() OVER (PARTITION BY TARGET ORDER BY ('0x' || substr(md5('42:' || SK_ID_CURR), 1, 15))::BIGINT, SK_ID_CURR) - 1) % 5) + 1 AS INTEGER) AS fold
FROM application_train
