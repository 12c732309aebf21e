-- Quartiles, whiskers within 1.5 IQR and outlier counts of raw height, weight and age.
WITH e AS (
    SELECT athlete_id, name, sex,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
           team, noc, games, year, season, city, sport, event,
           CASE WHEN medal = 'NA' THEN NULL ELSE medal END AS medal
    FROM athlete_events
), u AS (SELECT 'height' AS column_name, height AS value FROM e UNION ALL SELECT 'weight', weight FROM e UNION ALL SELECT 'age', age FROM e), s AS (
    SELECT column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM u GROUP BY column_name
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s
)
SELECT f.column_name, f.n::BIGINT AS n, (q1) AS q1, (median) AS median, (q3) AS q3,
       (iqr) AS iqr,
       min(u.value) FILTER (WHERE u.value >= lo) AS lower_whisker,
       max(u.value) FILTER (WHERE u.value <= hi) AS upper_whisker,
       CASE WHEN f.n > 0 THEN count(*) FILTER (WHERE u.value < lo) END::BIGINT AS low_outliers,
       CASE WHEN f.n > 0 THEN count(*) FILTER (WHERE u.value > hi) END::BIGINT AS high_outliers
FROM f JOIN u ON u.column_name = f.column_name
GROUP BY f.column_name, f.n, q1, median, q3, iqr
