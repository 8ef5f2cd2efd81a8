-- Share of each applicant's earlier applications in every observed category, missing included.
WITH known AS (
  SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), r AS (
  SELECT * FROM previous_application
  WHERE NAME_CONTRACT_STATUS IS DISTINCT FROM 'Canceled' AND SK_ID_CURR IN (SELECT SK_ID_CURR FROM known)
), l AS (
  SELECT SK_ID_CURR, feature, CASE WHEN value IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE value END AS value
  FROM r UNPIVOT INCLUDE NULLS (value FOR feature IN (NAME_CONTRACT_TYPE, WEEKDAY_APPR_PROCESS_START,
        FLAG_LAST_APPL_PER_CONTRACT, NAME_CONTRACT_STATUS, NAME_PAYMENT_TYPE, CODE_REJECT_REASON, NAME_CLIENT_TYPE,
        NAME_PORTFOLIO, CHANNEL_TYPE, NAME_YIELD_GROUP))
), vocab AS (
  SELECT DISTINCT feature, value FROM l WHERE value IS NOT NULL
  UNION ALL SELECT DISTINCT feature, CAST(NULL AS VARCHAR) FROM l
), apps AS (
  SELECT SK_ID_CURR, COUNT(*) AS n FROM r GROUP BY SK_ID_CURR
), hits AS (
  SELECT SK_ID_CURR, feature, value, COUNT(*) AS c FROM l GROUP BY ALL
)
SELECT a.SK_ID_CURR, v.feature, v.value, COALESCE(h.c, 0) / a.n AS share
FROM apps a CROSS JOIN vocab v
LEFT JOIN hits h ON h.SK_ID_CURR = a.SK_ID_CURR AND h.feature = v.feature AND h.value IS NOT DISTINCT FROM v.value
