-- Earlier applications read with the raw-file rules: missing tokens to NULL, whole yes/no columns to booleans.
SELECT * REPLACE (
  CASE WHEN FLAG_LAST_APPL_PER_CONTRACT IN ('Y', 'F', 'Yes', 'True') THEN TRUE
       WHEN FLAG_LAST_APPL_PER_CONTRACT IN ('N', 'M', 'No', 'False') THEN FALSE END AS FLAG_LAST_APPL_PER_CONTRACT,
  NULLIF(CASE WHEN NAME_CONTRACT_TYPE IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_CONTRACT_TYPE END, '') AS NAME_CONTRACT_TYPE,
  NULLIF(CASE WHEN WEEKDAY_APPR_PROCESS_START IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE WEEKDAY_APPR_PROCESS_START END, '') AS WEEKDAY_APPR_PROCESS_START,
  NULLIF(CASE WHEN NAME_CONTRACT_STATUS IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_CONTRACT_STATUS END, '') AS NAME_CONTRACT_STATUS,
  NULLIF(CASE WHEN NAME_PAYMENT_TYPE IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_PAYMENT_TYPE END, '') AS NAME_PAYMENT_TYPE,
  NULLIF(CASE WHEN CODE_REJECT_REASON IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE CODE_REJECT_REASON END, '') AS CODE_REJECT_REASON,
  NULLIF(CASE WHEN NAME_CLIENT_TYPE IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_CLIENT_TYPE END, '') AS NAME_CLIENT_TYPE,
  NULLIF(CASE WHEN NAME_PORTFOLIO IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_PORTFOLIO END, '') AS NAME_PORTFOLIO,
  NULLIF(CASE WHEN CHANNEL_TYPE IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE CHANNEL_TYPE END, '') AS CHANNEL_TYPE,
  NULLIF(CASE WHEN NAME_YIELD_GROUP IN ('XNA', 'XPA', 'XAP', 'nan') THEN NULL ELSE NAME_YIELD_GROUP END, '') AS NAME_YIELD_GROUP
)
FROM previous_application
