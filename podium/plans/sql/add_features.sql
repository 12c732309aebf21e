-- Fully cleaned entries with the body-mass feature and each name's medal rows.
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
), t AS (
    SELECT name, count(*) AS n FROM e WHERE medal IN ('Gold', 'Silver', 'Bronze') GROUP BY name
), f AS (
    SELECT c.*, c.weight / (c.height * c.height / 100) AS bmi,
           coalesce(t.n, 0)::BIGINT AS all_time_total
    FROM c LEFT JOIN t ON c.name = t.name
)
SELECT athlete_id, name, sex, (age) AS age, (height) AS height,
       (weight) AS weight, team, noc, games, year, season, city, sport, event, medal,
       (bmi) AS bmi, all_time_total
FROM f
