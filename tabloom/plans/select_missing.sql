-- Missing fraction of every applicant column, flagged above 0.6.
WITH t AS (SELECT SK_ID_CURR AS rid, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))::VARCHAR FROM application_train),
l AS (SELECT rid, feature, value FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE value) WHERE value NOT IN ('XNA', 'XPA', 'XAP', 'nan')),
cols AS (
  SELECT column_name AS feature, ordinal_position AS pos, data_type FROM information_schema.columns
  WHERE table_name = 'application_train' AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
),
n AS (SELECT COUNT(*) AS rows FROM application_train),
miss AS (
  SELECT cols.feature, cols.pos, (n.rows - COALESCE(c.filled, 0)) / n.rows AS missing_fraction
  FROM cols CROSS JOIN n LEFT JOIN (SELECT feature, COUNT(*) AS filled FROM l GROUP BY feature) c USING (feature)
)
SELECT feature, missing_fraction, missing_fraction > 0.6 AS flagged FROM miss
