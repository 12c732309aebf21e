-- Per team in Ice Hockey: rows and mean bmi.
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
), p AS (
    SELECT team, count(*)::BIGINT AS medals, avg(weight / (height * height / 100)) AS avg_bmi
    FROM c WHERE sport = 'Ice Hockey'
    GROUP BY team
)
SELECT team, medals, (avg_bmi) AS avg_bmi
FROM p
ORDER BY medals DESC, team

