-- Correlation and slope of medals on team body measures.
WITH e AS (
    SELECT athlete_id, name, sex,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
           team, noc, games, year, season, city, sport, event,
           CASE WHEN medal = 'NA' THEN NULL ELSE medal END AS medal
    FROM athlete_events
), l1 AS (
    SELECT * REPLACE (
        coalesce(weight, median(weight) OVER (PARTITION BY sex, sport)) AS weight,
        coalesce(height, avg(height) OVER (PARTITION BY sex, sport)) AS height)
    FROM e
), c AS (
    SELECT * REPLACE (
        coalesce(weight, median(weight) OVER (PARTITION BY sex)) AS weight,
        coalesce(height, avg(height) OVER (PARTITION BY sex)) AS height,
        coalesce(age, (SELECT median(age) FROM e)) AS age)
    FROM l1
), h AS (
    SELECT team, count(*) AS y, avg(height) AS x FROM c
    WHERE sport = 'Athletics' AND medal IN ('Gold', 'Silver', 'Bronze') GROUP BY team
), b AS (
    SELECT team, count(*) AS y, avg(weight / (height * height / 100)) AS x FROM c
    WHERE sport = 'Ice Hockey' GROUP BY team
), s AS (
    SELECT 'Athletics' AS sport, 'avg_height' AS x_name, count(*) AS n, corr(y, x) AS r,
           regr_slope(y, x) AS slope, max(x) > min(x) AS xv, max(y) > min(y) AS yv FROM h
    UNION ALL
    SELECT 'Ice Hockey', 'avg_bmi', count(*), corr(y, x), regr_slope(y, x), max(x) > min(x), max(y) > min(y) FROM b
)
SELECT sport, x_name, 'medals' AS y_name, n::BIGINT AS n,
       (CASE WHEN n >= 2 AND xv AND yv THEN r END) AS r,
       (CASE WHEN n >= 2 AND xv THEN slope END) AS slope
FROM s
