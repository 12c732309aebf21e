-- Equal-width density histogram of raw height, weight and age with automatic bins.
WITH e AS (
    SELECT athlete_id, name, sex,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
           team, noc, games, year, season, city, sport, event,
           CASE WHEN medal = 'NA' THEN NULL ELSE medal END AS medal
    FROM athlete_events
), u AS (SELECT * FROM (SELECT 'height' AS column_name, height AS value FROM e UNION ALL SELECT 'weight', weight FROM e UNION ALL SELECT 'age', age FROM e) WHERE value IS NOT NULL), s AS (
    SELECT column_name, count(*) AS n, min(value) AS mn, max(value) AS mx,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM u GROUP BY column_name
), b AS (
    SELECT *, CAST(CASE WHEN mx = mn THEN 1
                        WHEN q3 - q1 > 0 THEN least(50, ceil((mx - mn) / (2 * (q3 - q1) * pow(n, -1.0 / 3))))
                        ELSE least(50, floor(sqrt(n))) END AS INTEGER) AS bins
    FROM s
), c AS (
    SELECT u.column_name,
           CASE WHEN mx = mn THEN 1
                ELSE CAST(least(bins, 1 + floor((value - mn) * bins / (mx - mn))) AS INTEGER) END AS bin,
           count(*) AS cnt
    FROM u JOIN b ON u.column_name = b.column_name
    GROUP BY 1, 2
), g AS (
    SELECT column_name, n, mn, mx, bins, unnest(range(1, bins + 1)) AS bin FROM b
), h AS (
    SELECT g.column_name, CAST(g.bin AS INTEGER) AS bin, mn + (g.bin - 1) * ((mx - mn) / bins) AS lo,
           mn + g.bin * ((mx - mn) / bins) AS hi, coalesce(cnt, 0)::BIGINT AS count, n
    FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
)
SELECT column_name, bin, (lo) AS lo, (hi) AS hi, count,
       (CASE WHEN hi <> lo THEN count / (n * (hi - lo)) END) AS density
FROM h
