-- Point-of-sale and cash balance statistics per applicant.
SELECT SK_ID_CURR,
  CAST(MAX(MONTHS_BALANCE) AS DOUBLE) AS POS_MONTHS_BALANCE_MAX,
  AVG(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MEAN,
  CAST(COUNT(*) AS BIGINT) AS POS_MONTHS_BALANCE_SIZE,
  CAST(MAX(SK_DPD) AS DOUBLE) AS POS_SK_DPD_MAX, AVG(SK_DPD) AS POS_SK_DPD_MEAN,
  CAST(MAX(SK_DPD_DEF) AS DOUBLE) AS POS_SK_DPD_DEF_MAX, AVG(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
  MAX(CNT_INSTALMENT_FUTURE - CNT_INSTALMENT) AS POS_DIFF_CTN_INSTALLMENT_MAX,
  AVG(CNT_INSTALMENT_FUTURE - CNT_INSTALMENT) AS POS_DIFF_CTN_INSTALLMENT_MEAN,
  CAST(COUNT(*) AS BIGINT) AS POS_COUNT
FROM pos_cash_balance
GROUP BY SK_ID_CURR
