-- The sixteen NEW_* applicant features over train and test together.
WITH b AS (
WITH u AS (
  SELECT *, 'train' AS _type FROM application_train
  UNION ALL BY NAME
  SELECT *, 'test' AS _type FROM application_test
)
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
), docs AS (
  SELECT SK_ID_CURR, COUNT(v) AS n, AVG(v) AS m FROM (UNPIVOT b ON FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9 INTO NAME k VALUE v) GROUP BY SK_ID_CURR
), docs2 AS (
  SELECT d.SK_ID_CURR, d.n,
    SUM(POWER(u.v - d.m, 2)) AS s2, SUM(POWER(u.v - d.m, 4)) AS s4
  FROM docs d JOIN (UNPIVOT b ON FLAG_DOCUMENT_2, FLAG_DOCUMENT_3, FLAG_DOCUMENT_4, FLAG_DOCUMENT_5, FLAG_DOCUMENT_6, FLAG_DOCUMENT_7, FLAG_DOCUMENT_8, FLAG_DOCUMENT_9 INTO NAME k VALUE v) u USING (SK_ID_CURR)
  GROUP BY d.SK_ID_CURR, d.n
), kurt AS (
  SELECT SK_ID_CURR,
    CASE WHEN n < 4 THEN NULL WHEN s2 = 0 THEN 0.0
         ELSE n * (n + 1) * (n - 1) * s4 / ((n - 2) * (n - 3) * s2 * s2) - 3.0 * (n - 1) * (n - 1) / ((n - 2) * (n - 3)) END AS k
  FROM docs2
), ext AS (
  SELECT SK_ID_CURR, STDDEV_SAMP(v) AS sd FROM (UNPIVOT b ON EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 INTO NAME k VALUE v) GROUP BY SK_ID_CURR
), org AS (
  SELECT ORGANIZATION_TYPE, MEDIAN(AMT_INCOME_TOTAL) AS med FROM b WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE
), f AS (
  SELECT b.*, kurt.k, ext.sd, org.med FROM b
  LEFT JOIN kurt USING (SK_ID_CURR) LEFT JOIN ext USING (SK_ID_CURR) LEFT JOIN org USING (ORGANIZATION_TYPE)
)
SELECT SK_ID_CURR, _type, TARGET,
  AMT_CREDIT / NULLIF(AMT_ANNUITY, 0) AS NEW_CREDIT_TO_ANNUITY_RATIO,
  AMT_CREDIT / NULLIF(AMT_GOODS_PRICE, 0) AS NEW_CREDIT_TO_GOODS_RATIO,
  k AS NEW_DOC_IND_KURT,
  CAST(COALESCE(FLAG_OWN_CAR, 0) + COALESCE(FLAG_OWN_REALTY, 0) + COALESCE(FLAG_MOBIL, 0) + COALESCE(FLAG_EMP_PHONE, 0) + COALESCE(FLAG_WORK_PHONE, 0) + COALESCE(FLAG_CONT_MOBILE, 0) + COALESCE(FLAG_PHONE, 0) + COALESCE(FLAG_EMAIL, 0) AS DOUBLE) AS NEW_LIVE_IND_SUM,
  AMT_INCOME_TOTAL / NULLIF(1 + CNT_CHILDREN, 0) AS NEW_INC_PER_CHLD,
  med AS NEW_INC_BY_ORG,
  DAYS_EMPLOYED / NULLIF(DAYS_BIRTH, 0) AS NEW_EMPLOY_TO_BIRTH_RATIO,
  AMT_ANNUITY / NULLIF(1 + AMT_INCOME_TOTAL, 0) AS NEW_ANNUITY_TO_INCOME_RATIO,
  EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS NEW_SOURCES_PROD,
  (COALESCE(EXT_SOURCE_1, 0) + COALESCE(EXT_SOURCE_2, 0) + COALESCE(EXT_SOURCE_3, 0))
    / NULLIF(CAST(EXT_SOURCE_1 IS NOT NULL AS INT) + CAST(EXT_SOURCE_2 IS NOT NULL AS INT) + CAST(EXT_SOURCE_3 IS NOT NULL AS INT), 0) AS NEW_EXT_SOURCES_MEAN,
  COALESCE(sd, AVG(sd) OVER ()) AS NEW_SCORES_STD,
  OWN_CAR_AGE / NULLIF(DAYS_BIRTH, 0) AS NEW_CAR_TO_BIRTH_RATIO,
  OWN_CAR_AGE / NULLIF(DAYS_EMPLOYED, 0) AS NEW_CAR_TO_EMPLOY_RATIO,
  DAYS_LAST_PHONE_CHANGE / NULLIF(DAYS_BIRTH, 0) AS NEW_PHONE_TO_BIRTH_RATIO,
  DAYS_LAST_PHONE_CHANGE / NULLIF(DAYS_EMPLOYED, 0) AS NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER,
  AMT_CREDIT / NULLIF(AMT_INCOME_TOTAL, 0) AS NEW_CREDIT_TO_INCOME_RATIO
FROM f
