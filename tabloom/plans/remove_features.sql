-- Applicant columns kept after dropping every flagged feature.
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
),
uniq AS (
  SELECT cols.feature, cols.pos, CAST(COALESCE(c.k, 0) AS BIGINT) AS n_unique
  FROM cols LEFT JOIN (SELECT feature, COUNT(DISTINCT value) AS k FROM l GROUP BY feature) c USING (feature)
),
num AS (
  SELECT l.rid, l.feature, cols.pos, CAST(l.value AS DOUBLE) AS v FROM l JOIN cols USING (feature)
  WHERE cols.data_type IN ('BIGINT', 'DOUBLE')
),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.pos AS pa, b.pos AS pb,
    CASE WHEN COUNT(*) >= 2 AND VAR_POP(a.v) > 0 AND VAR_POP(b.v) > 0 THEN CORR(a.v, b.v) END AS corr
  FROM num a JOIN num b USING (rid) GROUP BY ALL
),
coll AS (SELECT feature_b AS drop_feature, feature_a AS corr_feature, corr AS corr_value FROM pairs WHERE pa < pb AND ABS(corr) > 0.98),
flags AS (
  SELECT feature, 'missing' AS method FROM miss WHERE missing_fraction > 0.6
  UNION SELECT feature, 'single_unique' FROM uniq WHERE n_unique = 1
  UNION SELECT drop_feature, 'collinear' FROM coll
),
allcols AS (SELECT column_name AS feature FROM information_schema.columns WHERE table_name = 'application_train')
SELECT feature, feature IN ('SK_ID_CURR', 'TARGET') OR feature NOT IN (SELECT feature FROM flags) AS kept FROM allcols
