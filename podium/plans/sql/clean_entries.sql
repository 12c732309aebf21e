-- Weight (median) and height (mean) filled by (sex, sport), then by sex over the
-- first fill's output, then age by the overall median.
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
), l2 AS (
    SELECT * REPLACE (
        coalesce(weight, median(weight) OVER (PARTITION BY sex)) AS weight,
        coalesce(height, avg(height) OVER (PARTITION BY sex)) AS height)
    FROM l1
)
SELECT athlete_id, name, sex, (coalesce(age, (SELECT median(age) FROM e))) AS age, (height) AS height,
       (weight) AS weight, team, noc, games, year, season, city, sport, event, medal
FROM l2
