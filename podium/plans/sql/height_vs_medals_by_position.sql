-- Mean height and row counts per team sorted apart and paired by rank.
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
    SELECT team, count(*)::BIGINT AS medals, avg(height) AS avg_height
    FROM c WHERE sport = 'Athletics' AND medal IN ('Gold', 'Silver', 'Bronze')
    GROUP BY team
), x AS (
    SELECT row_number() OVER (ORDER BY avg_height DESC NULLS LAST, team) AS position, avg_height FROM p
), y AS (
    SELECT row_number() OVER (ORDER BY medals DESC, team) AS position, medals FROM p
)
SELECT x.position::BIGINT AS position, (x.avg_height) AS avg_height, y.medals
FROM x JOIN y ON x.position = y.position
