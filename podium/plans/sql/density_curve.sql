-- Gaussian kernel density of raw height, weight and age on a 200-point grid.
WITH e AS (
    SELECT athlete_id, name, sex,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
           team, noc, games, year, season, city, sport, event,
           CASE WHEN medal = 'NA' THEN NULL ELSE medal END AS medal
    FROM athlete_events
), u AS (SELECT * FROM (SELECT 'height' AS column_name, height AS value FROM e UNION ALL SELECT 'weight', weight FROM e UNION ALL SELECT 'age', age FROM e) WHERE value IS NOT NULL), s AS (
    SELECT column_name, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h,
           min(value) AS mn, max(value) AS mx, stddev_samp(value) AS sd
    FROM u GROUP BY column_name
), g AS (
    SELECT column_name, n, h, unnest(range(0, 200)) AS i, mn - 3 * h AS x0, (mx - mn + 6 * h) / 199 AS dx
    FROM s WHERE n >= 2 AND sd > 0
)
SELECT g.column_name, CAST(g.i + 1 AS INTEGER) AS point, (x0 + g.i * dx) AS x,
       (sum(exp(-pow((x0 + g.i * dx - u.value) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi()))) AS density
FROM g JOIN u ON g.column_name = u.column_name
GROUP BY g.column_name, g.i, x0, dx, g.n, g.h
