-- Missing age, height and weight after each cleaning stage.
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
), l3 AS (
    SELECT * REPLACE (coalesce(age, (SELECT median(age) FROM e)) AS age) FROM l2
), stages AS (
    SELECT 'raw' AS stage, * FROM e
    UNION ALL SELECT 'sex_sport', * FROM l1
    UNION ALL SELECT 'sex', * FROM l2
    UNION ALL SELECT 'age', * FROM l3
)
SELECT column_name, stage, count(*) FILTER (WHERE value IS NULL)::BIGINT AS missing
FROM (
    SELECT stage, 'age' AS column_name, age AS value FROM stages
    UNION ALL SELECT stage, 'height', height FROM stages
    UNION ALL SELECT stage, 'weight', weight FROM stages
)
GROUP BY column_name, stage
