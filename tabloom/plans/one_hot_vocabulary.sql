-- One-hot vocabulary of the cleaned applicant string columns, with missing indicators.
WITH u AS (
  SELECT NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, ORGANIZATION_TYPE FROM application_train
  UNION ALL SELECT NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, ORGANIZATION_TYPE FROM application_test
), l AS (
  SELECT feature, CASE WHEN value IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE value END AS value
  FROM u UNPIVOT INCLUDE NULLS (value FOR feature IN (NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, ORGANIZATION_TYPE))
)
SELECT feature, value, feature || '_' || value AS indicator, CAST(COUNT(*) AS BIGINT) AS n_ones
FROM l WHERE value IS NOT NULL GROUP BY feature, value
UNION ALL
SELECT feature, CAST(NULL AS VARCHAR) AS value, feature || '_nan' AS indicator, CAST(COUNT(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_ones
FROM l GROUP BY feature
