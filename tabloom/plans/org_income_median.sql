-- Exact median income per organisation type over train and test applicants.
WITH u AS (
  SELECT ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_train
  UNION ALL SELECT ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_test
)
SELECT ORGANIZATION_TYPE AS organization_type, CAST(COUNT(AMT_INCOME_TOTAL) AS BIGINT) AS n,
       CAST(MEDIAN(AMT_INCOME_TOTAL) AS DOUBLE) AS median_income
FROM u
WHERE ORGANIZATION_TYPE IS NOT NULL AND ORGANIZATION_TYPE NOT IN ('XNA', 'XPA', 'XAP', 'nan')
GROUP BY ORGANIZATION_TYPE
