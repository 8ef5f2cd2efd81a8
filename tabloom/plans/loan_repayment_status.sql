WITH known AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
), paid AS (
    SELECT SK_ID_PREV,
           coalesce(sum(AMT_INSTALMENT), 0)::DOUBLE AS AMT_INSTALMENT,
           coalesce(sum(AMT_PAYMENT), 0)::DOUBLE AS AMT_PAYMENT
    FROM installments_payments WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM known)
    GROUP BY SK_ID_PREV
), loans AS (
    SELECT SK_ID_PREV, SK_ID_CURR, AMT_CREDIT::DOUBLE AS AMT_CREDIT,
           nullif(DAYS_TERMINATION, 365243)::DOUBLE AS DAYS_TERMINATION
    FROM previous_application
    WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM known)
      AND NAME_CONTRACT_STATUS IS DISTINCT FROM 'Canceled'
)
SELECT SK_ID_PREV, SK_ID_CURR, AMT_INSTALMENT, AMT_PAYMENT, AMT_CREDIT, DAYS_TERMINATION,
       AMT_PAYMENT - AMT_CREDIT AS DIFF_DUE_PREV,
       AMT_PAYMENT / nullif(AMT_CREDIT, 0) AS RATIO_DUE_PREV
FROM paid LEFT JOIN loans USING (SK_ID_PREV)
