-- The 50 features of highest mean importance per run, with their fold rows.
WITH m AS (SELECT run_name, feature, AVG(importance) AS mean_importance FROM run_importances GROUP BY ALL),
t AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_name ORDER BY mean_importance DESC, feature) AS rk FROM m)
SELECT i.run_name, i.feature, i.fold, i.importance, t.mean_importance, CAST(t.rk AS INTEGER) AS rank
FROM run_importances i JOIN t USING (run_name, feature) WHERE t.rk <= 50
