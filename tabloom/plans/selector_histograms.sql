-- Feature counts per missing-fraction decile and per distinct-count bin.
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
g AS (SELECT CAST(UNNEST(range(0, 10)) AS INTEGER) AS bin),
mb AS (SELECT (SELECT COUNT(*) FROM range(0, 10) r(k) WHERE k / 10 <= missing_fraction) - 1 AS bin FROM miss),
rng AS (SELECT CAST(MIN(n_unique) AS DOUBLE) AS lo, CAST(MAX(n_unique) AS DOUBLE) AS hi, (MAX(n_unique) - MIN(n_unique)) / 10 AS w FROM uniq),
ub AS (
  SELECT CASE WHEN rng.hi = rng.lo THEN 0 ELSE (SELECT COUNT(*) FROM range(0, 10) r(k) WHERE rng.lo + k * rng.w <= n_unique) - 1 END AS bin
  FROM uniq CROSS JOIN rng
)
SELECT 'missing_fraction' AS stat, g.bin, g.bin / 10 AS lower, (g.bin + 1) / 10 AS upper,
  CAST((SELECT COUNT(*) FROM mb WHERE mb.bin = g.bin) AS BIGINT) AS n_features FROM g
UNION ALL
SELECT 'n_unique', g.bin, rng.lo + g.bin * rng.w, rng.lo + (g.bin + 1) * rng.w,
  CAST((SELECT COUNT(*) FROM ub WHERE ub.bin = g.bin) AS BIGINT) FROM g CROSS JOIN rng
