-- Rows, applicants and known applicants per credit child table.
WITH known AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), t AS (
  SELECT 'previous_application' AS table_name, SK_ID_CURR FROM previous_application
  UNION ALL SELECT 'bureau', SK_ID_CURR FROM bureau
  UNION ALL SELECT 'pos_cash_balance', SK_ID_CURR FROM pos_cash_balance
  UNION ALL SELECT 'installments_payments', SK_ID_CURR FROM installments_payments
  UNION ALL SELECT 'credit_card_balance', SK_ID_CURR FROM credit_card_balance
)
SELECT table_name,
  CAST(COUNT(*) AS BIGINT) AS n_rows,
  CAST(COUNT(DISTINCT t.SK_ID_CURR) AS BIGINT) AS n_applicants,
  CAST(COUNT(DISTINCT t.SK_ID_CURR) FILTER (WHERE k.SK_ID_CURR IS NOT NULL) AS BIGINT) AS n_known,
  CAST(COUNT(DISTINCT t.SK_ID_CURR) - COUNT(DISTINCT t.SK_ID_CURR) FILTER (WHERE k.SK_ID_CURR IS NOT NULL) AS BIGINT) AS n_unknown,
  CAST(COUNT(*) FILTER (WHERE k.SK_ID_CURR IS NOT NULL) AS BIGINT) AS n_rows_known
FROM t LEFT JOIN known k ON t.SK_ID_CURR = k.SK_ID_CURR
GROUP BY table_name
