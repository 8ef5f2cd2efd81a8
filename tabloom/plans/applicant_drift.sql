-- Distance of test applicants from train applicants in every column of the cleaned table.
WITH u AS (
  SELECT *, 'train' AS _type FROM application_train
  UNION ALL BY NAME
  SELECT *, 'test' AS _type FROM application_test
),
base AS (
SELECT
  SK_ID_CURR,
  CAST(TARGET AS INTEGER) AS TARGET,
  _type,
  CAST(CASE WHEN NAME_CONTRACT_TYPE = 'Cash loans' THEN 1 WHEN NAME_CONTRACT_TYPE = 'Revolving loans' THEN 0 END AS INTEGER) AS NAME_CONTRACT_TYPE,
  CAST(CASE WHEN CODE_GENDER IN ('F', 'True') THEN 1 WHEN CODE_GENDER IN ('M', 'False') THEN 0 END AS INTEGER) AS CODE_GENDER,
  CAST(CASE WHEN FLAG_OWN_CAR IN ('Y', 'True') THEN 1 WHEN FLAG_OWN_CAR IN ('N', 'False') THEN 0 END AS INTEGER) AS FLAG_OWN_CAR,
  CAST(CASE WHEN FLAG_OWN_REALTY IN ('Y', 'True') THEN 1 WHEN FLAG_OWN_REALTY IN ('N', 'False') THEN 0 END AS INTEGER) AS FLAG_OWN_REALTY,
  CNT_CHILDREN,
  AMT_INCOME_TOTAL,
  AMT_CREDIT,
  AMT_ANNUITY,
  AMT_GOODS_PRICE,
  CASE WHEN NAME_INCOME_TYPE IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_INCOME_TYPE END AS NAME_INCOME_TYPE,
  CASE WHEN NAME_EDUCATION_TYPE IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_EDUCATION_TYPE END AS NAME_EDUCATION_TYPE,
  CASE WHEN NAME_FAMILY_STATUS IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_FAMILY_STATUS END AS NAME_FAMILY_STATUS,
  CASE WHEN ORGANIZATION_TYPE IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE ORGANIZATION_TYPE END AS ORGANIZATION_TYPE,
  DAYS_BIRTH,
  NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
  DAYS_REGISTRATION,
  DAYS_ID_PUBLISH,
  DAYS_LAST_PHONE_CHANGE,
  OWN_CAR_AGE,
  FLAG_MOBIL,
  FLAG_EMP_PHONE,
  FLAG_WORK_PHONE,
  FLAG_CONT_MOBILE,
  FLAG_PHONE,
  FLAG_EMAIL,
  AREA_FLAG_URBAN,
  REGION_RATING_CLIENT,
  REG_CITY_NOT_WORK_CITY,
  EXT_SOURCE_1,
  EXT_SOURCE_2,
  EXT_SOURCE_3,
  OBS_30_CNT_SOCIAL_CIRCLE,
  DEF_30_CNT_SOCIAL_CIRCLE,
  OBS_60_CNT_SOCIAL_CIRCLE,
  DEF_60_CNT_SOCIAL_CIRCLE,
  CAST(CASE WHEN EMERGENCYSTATE_MODE IN ('Yes', 'True') THEN 1 WHEN EMERGENCYSTATE_MODE IN ('No', 'False') THEN 0 END AS INTEGER) AS EMERGENCYSTATE_MODE,
  APARTMENTS_AVG,
  APARTMENTS_MEDI,
  APARTMENTS_MODE,
  FLAG_DOCUMENT_2,
  FLAG_DOCUMENT_3,
  FLAG_DOCUMENT_4,
  FLAG_DOCUMENT_5,
  FLAG_DOCUMENT_6,
  FLAG_DOCUMENT_7,
  FLAG_DOCUMENT_8,
  FLAG_DOCUMENT_9,
  AMT_REQ_CREDIT_BUREAU_YEAR
FROM u
),
numbers AS (
  UNPIVOT (SELECT _type, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, _type, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, ORGANIZATION_TYPE))::DOUBLE FROM base)
  ON COLUMNS(* EXCLUDE (_type)) INTO NAME feature VALUE value
),
texts AS (
  UNPIVOT (SELECT _type, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, ORGANIZATION_TYPE FROM base)
  ON COLUMNS(* EXCLUDE (_type)) INTO NAME feature VALUE value
),
shares AS (
  SELECT feature, number, text,
    COUNT(*) FILTER (WHERE _type = 'train') / NULLIF(SUM(COUNT(*) FILTER (WHERE _type = 'train')) OVER f, 0) AS train,
    COUNT(*) FILTER (WHERE _type = 'test') / NULLIF(SUM(COUNT(*) FILTER (WHERE _type = 'test')) OVER f, 0) AS test
  FROM (SELECT _type, feature, value AS number, NULL AS text FROM numbers UNION ALL SELECT _type, feature, NULL, value FROM texts)
  GROUP BY feature, number, text
  WINDOW f AS (PARTITION BY feature)
),
steps AS (
  SELECT *, ABS(SUM(train - test) OVER (PARTITION BY feature ORDER BY number)) AS apart FROM shares
),
drift AS (
  SELECT feature, CASE WHEN COUNT(number) > 0 THEN MAX(apart) ELSE SUM(ABS(train - test)) / 2 END AS drift
  FROM steps GROUP BY feature
),
filled AS (
  SELECT feature, COUNT(*) FILTER (WHERE _type = 'train') AS train, COUNT(*) FILTER (WHERE _type = 'test') AS test
  FROM (SELECT _type, feature FROM numbers UNION ALL SELECT _type, feature FROM texts) GROUP BY feature
),
features AS (
  SELECT column_name AS feature FROM information_schema.columns
  WHERE table_name = 'application_train' AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
),
sides AS (SELECT COUNT(*) FILTER (WHERE _type = 'train') AS train, COUNT(*) FILTER (WHERE _type = 'test') AS test FROM base)
SELECT features.feature, 1 - COALESCE(filled.train, 0) / sides.train AS missing_train, 1 - COALESCE(filled.test, 0) / sides.test AS missing_test, drift
FROM features CROSS JOIN sides LEFT JOIN filled USING (feature) LEFT JOIN drift USING (feature)
