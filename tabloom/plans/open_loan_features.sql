-- Repayment profile of approved, open, non-revolving earlier loans, averaged per applicant.
WITH known AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), loans AS (
  SELECT SK_ID_PREV, SK_ID_CURR, AMT_CREDIT, CNT_PAYMENT FROM previous_application
  WHERE NAME_CONTRACT_STATUS = 'Approved'
    AND (DAYS_TERMINATION IS NULL OR DAYS_TERMINATION = 365243)
    AND NAME_CONTRACT_TYPE IS DISTINCT FROM 'Revolving loans'
    AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM known)
), p AS (
  SELECT i.SK_ID_PREV, i.NUM_INSTALMENT_NUMBER, i.AMT_INSTALMENT, i.AMT_PAYMENT,
         AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) AS PAYMENT_PERC,
         AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
         COALESCE(GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0) AS DPD,
         COALESCE(GREATEST(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT, 0), 0) AS DBD
  FROM installments_payments i
  WHERE i.SK_ID_CURR IN (SELECT SK_ID_CURR FROM known)
    AND i.SK_ID_PREV IN (SELECT SK_ID_PREV FROM loans)
), per_loan AS (
  SELECT SK_ID_PREV,
    MAX(DPD) AS INSTAL_PREV_DPD_MAX, AVG(DPD) AS INSTAL_PREV_DPD_MEAN, COALESCE(SUM(DPD), 0) AS INSTAL_PREV_DPD_SUM,
    MIN(DPD) AS INSTAL_PREV_DPD_MIN, STDDEV_SAMP(DPD) AS INSTAL_PREV_DPD_STD,
    MAX(DBD) AS INSTAL_PREV_DBD_MAX, AVG(DBD) AS INSTAL_PREV_DBD_MEAN, COALESCE(SUM(DBD), 0) AS INSTAL_PREV_DBD_SUM,
    MIN(DBD) AS INSTAL_PREV_DBD_MIN, STDDEV_SAMP(DBD) AS INSTAL_PREV_DBD_STD,
    MAX(PAYMENT_PERC) AS INSTAL_PREV_PAYMENT_PERC_MAX, AVG(PAYMENT_PERC) AS INSTAL_PREV_PAYMENT_PERC_MEAN,
    COALESCE(SUM(PAYMENT_PERC), 0) AS INSTAL_PREV_PAYMENT_PERC_SUM, MIN(PAYMENT_PERC) AS INSTAL_PREV_PAYMENT_PERC_MIN,
    STDDEV_SAMP(PAYMENT_PERC) AS INSTAL_PREV_PAYMENT_PERC_STD,
    MAX(PAYMENT_DIFF) AS INSTAL_PREV_PAYMENT_DIFF_MAX, AVG(PAYMENT_DIFF) AS INSTAL_PREV_PAYMENT_DIFF_MEAN,
    COALESCE(SUM(PAYMENT_DIFF), 0) AS INSTAL_PREV_PAYMENT_DIFF_SUM, MIN(PAYMENT_DIFF) AS INSTAL_PREV_PAYMENT_DIFF_MIN,
    STDDEV_SAMP(PAYMENT_DIFF) AS INSTAL_PREV_PAYMENT_DIFF_STD,
    COALESCE(SUM(AMT_INSTALMENT), 0) AS INSTAL_PREV_AMT_INSTALMENT_SUM,
    COALESCE(SUM(AMT_PAYMENT), 0) AS INSTAL_PREV_AMT_PAYMENT_SUM,
    CAST(MAX(NUM_INSTALMENT_NUMBER) AS DOUBLE) AS INSTAL_PREV_NUM_INSTALMENT_NUMBER_MAX
  FROM p GROUP BY SK_ID_PREV
), l AS (
  SELECT loans.SK_ID_CURR, per_loan.*, loans.AMT_CREDIT, loans.CNT_PAYMENT,
    INSTAL_PREV_AMT_PAYMENT_SUM - loans.AMT_CREDIT AS DIFF_DUE_PREV,
    INSTAL_PREV_AMT_PAYMENT_SUM / NULLIF(loans.AMT_CREDIT, 0) AS RATIO_DUE_PREV,
    INSTAL_PREV_NUM_INSTALMENT_NUMBER_MAX / NULLIF(loans.CNT_PAYMENT, 0) AS RATIO_NUM_INST,
    loans.CNT_PAYMENT - INSTAL_PREV_NUM_INSTALMENT_NUMBER_MAX AS DIFF_NUM_INST
  FROM per_loan JOIN loans USING (SK_ID_PREV)
)
SELECT SK_ID_CURR,
  AVG(INSTAL_PREV_DPD_MAX) AS INSTAL_PREV_DPD_MAX, AVG(INSTAL_PREV_DPD_MEAN) AS INSTAL_PREV_DPD_MEAN,
  AVG(INSTAL_PREV_DPD_SUM) AS INSTAL_PREV_DPD_SUM, AVG(INSTAL_PREV_DPD_MIN) AS INSTAL_PREV_DPD_MIN,
  AVG(INSTAL_PREV_DPD_STD) AS INSTAL_PREV_DPD_STD,
  AVG(INSTAL_PREV_DBD_MAX) AS INSTAL_PREV_DBD_MAX, AVG(INSTAL_PREV_DBD_MEAN) AS INSTAL_PREV_DBD_MEAN,
  AVG(INSTAL_PREV_DBD_SUM) AS INSTAL_PREV_DBD_SUM, AVG(INSTAL_PREV_DBD_MIN) AS INSTAL_PREV_DBD_MIN,
  AVG(INSTAL_PREV_DBD_STD) AS INSTAL_PREV_DBD_STD,
  AVG(INSTAL_PREV_PAYMENT_PERC_MAX) AS INSTAL_PREV_PAYMENT_PERC_MAX, AVG(INSTAL_PREV_PAYMENT_PERC_MEAN) AS INSTAL_PREV_PAYMENT_PERC_MEAN,
  AVG(INSTAL_PREV_PAYMENT_PERC_SUM) AS INSTAL_PREV_PAYMENT_PERC_SUM, AVG(INSTAL_PREV_PAYMENT_PERC_MIN) AS INSTAL_PREV_PAYMENT_PERC_MIN,
  AVG(INSTAL_PREV_PAYMENT_PERC_STD) AS INSTAL_PREV_PAYMENT_PERC_STD,
  AVG(INSTAL_PREV_PAYMENT_DIFF_MAX) AS INSTAL_PREV_PAYMENT_DIFF_MAX, AVG(INSTAL_PREV_PAYMENT_DIFF_MEAN) AS INSTAL_PREV_PAYMENT_DIFF_MEAN,
  AVG(INSTAL_PREV_PAYMENT_DIFF_SUM) AS INSTAL_PREV_PAYMENT_DIFF_SUM, AVG(INSTAL_PREV_PAYMENT_DIFF_MIN) AS INSTAL_PREV_PAYMENT_DIFF_MIN,
  AVG(INSTAL_PREV_PAYMENT_DIFF_STD) AS INSTAL_PREV_PAYMENT_DIFF_STD,
  AVG(INSTAL_PREV_AMT_INSTALMENT_SUM) AS INSTAL_PREV_AMT_INSTALMENT_SUM,
  AVG(INSTAL_PREV_AMT_PAYMENT_SUM) AS INSTAL_PREV_AMT_PAYMENT_SUM,
  AVG(INSTAL_PREV_NUM_INSTALMENT_NUMBER_MAX) AS INSTAL_PREV_NUM_INSTALMENT_NUMBER_MAX,
  AVG(AMT_CREDIT) AS AMT_CREDIT, AVG(CNT_PAYMENT) AS CNT_PAYMENT, AVG(DIFF_DUE_PREV) AS DIFF_DUE_PREV,
  AVG(RATIO_DUE_PREV) AS RATIO_DUE_PREV, AVG(RATIO_NUM_INST) AS RATIO_NUM_INST, AVG(DIFF_NUM_INST) AS DIFF_NUM_INST
FROM l GROUP BY SK_ID_CURR
