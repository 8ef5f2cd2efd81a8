-- Correlations between collinear-flagged features and their partners.
WITH t AS (SELECT SK_ID_CURR AS rid, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET))::VARCHAR FROM application_train),
l AS (SELECT rid, feature, value FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE value) WHERE value NOT IN ('XNA', 'XPA', 'XAP', 'nan')),
cols AS (
  SELECT column_name AS feature, ordinal_position AS pos, data_type FROM information_schema.columns
  WHERE table_name = 'application_train' AND column_name NOT IN ('SK_ID_CURR', 'TARGET')
),
n AS (SELECT COUNT(*) AS rows FROM application_train),
num AS (
  SELECT l.rid, l.feature, cols.pos, CAST(l.value AS DOUBLE) AS v FROM l JOIN cols USING (feature)
  WHERE cols.data_type IN ('BIGINT', 'DOUBLE')
),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.pos AS pa, b.pos AS pb,
    CASE WHEN COUNT(*) >= 2 AND VAR_POP(a.v) > 0 AND VAR_POP(b.v) > 0 THEN CORR(a.v, b.v) END AS corr
  FROM num a JOIN num b USING (rid) GROUP BY ALL
),
coll AS (SELECT feature_b AS drop_feature, feature_a AS corr_feature, corr AS corr_value FROM pairs WHERE pa < pb AND ABS(corr) > 0.98)
SELECT p.feature_a, p.feature_b, p.corr FROM pairs p
WHERE p.feature_a IN (SELECT drop_feature FROM coll) AND p.feature_b IN (SELECT corr_feature FROM coll)
