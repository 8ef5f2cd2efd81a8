-- Instalment statistics per known applicant.
WITH known AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), p AS (
  SELECT i.*,
         AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) AS PAYMENT_PERC,
         AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
         COALESCE(GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0) AS DPD,
         COALESCE(GREATEST(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT, 0), 0) AS DBD
  FROM installments_payments i
  WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM known)
)
SELECT SK_ID_CURR,
  CAST(COUNT(DISTINCT NUM_INSTALMENT_VERSION) AS BIGINT) AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
  MAX(DPD) AS INSTAL_DPD_MAX, AVG(DPD) AS INSTAL_DPD_MEAN, COALESCE(SUM(DPD), 0) AS INSTAL_DPD_SUM,
  MIN(DPD) AS INSTAL_DPD_MIN, STDDEV_SAMP(DPD) AS INSTAL_DPD_STD,
  MAX(DBD) AS INSTAL_DBD_MAX, AVG(DBD) AS INSTAL_DBD_MEAN, COALESCE(SUM(DBD), 0) AS INSTAL_DBD_SUM,
  MIN(DBD) AS INSTAL_DBD_MIN, STDDEV_SAMP(DBD) AS INSTAL_DBD_STD,
  MAX(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MAX, AVG(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MEAN,
  VAR_SAMP(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_VAR, MIN(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MIN,
  STDDEV_SAMP(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_STD,
  MAX(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MAX, AVG(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MEAN,
  VAR_SAMP(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_VAR, MIN(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MIN,
  STDDEV_SAMP(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_STD,
  MAX(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MAX, AVG(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MEAN,
  COALESCE(SUM(AMT_INSTALMENT), 0) AS INSTAL_AMT_INSTALMENT_SUM, MIN(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MIN,
  STDDEV_SAMP(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_STD,
  MIN(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MIN, MAX(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MAX,
  AVG(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN, COALESCE(SUM(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM,
  STDDEV_SAMP(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_STD,
  MAX(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX, AVG(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
  COALESCE(SUM(DAYS_ENTRY_PAYMENT), 0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
  STDDEV_SAMP(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_STD,
  CAST(COUNT(*) AS BIGINT) AS INSTAL_COUNT
FROM p
GROUP BY SK_ID_CURR
