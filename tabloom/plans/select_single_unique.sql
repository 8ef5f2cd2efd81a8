-- Distinct non-missing values of every applicant column, flagged when exactly one.
WITH t AS (SELECT SK_ID_CURR AS rid, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))::VARCHAR FROM application_train),
l AS (SELECT rid, feature, value FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE value) WHERE value NOT IN ('XNA', 'XPA', 'XAP', 'nan')),
cols AS (
  SELECT column_name AS feature, ordinal_position AS pos, data_type FROM information_schema.columns
  WHERE table_name = 'application_train' AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
),
n AS (SELECT COUNT(*) AS rows FROM application_train),
uniq AS (
  SELECT cols.feature, cols.pos, CAST(COALESCE(c.k, 0) AS BIGINT) AS n_unique
  FROM cols LEFT JOIN (SELECT feature, COUNT(DISTINCT value) AS k FROM l GROUP BY feature) c USING (feature)
)
SELECT feature, n_unique, n_unique = 1 AS flagged FROM uniq
