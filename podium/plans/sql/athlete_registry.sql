WITH tidy AS (
  SELECT * REPLACE (trim(regexp_replace(name, ' +', ' ', 'g')) AS name) FROM athlete_events
), names AS (
  SELECT athlete_id, name, row_number() OVER (PARTITION BY athlete_id ORDER BY count(*) DESC, name) AS place
  FROM tidy GROUP BY athlete_id, name
), sexes AS (
  SELECT athlete_id, sex, row_number() OVER (PARTITION BY athlete_id ORDER BY count(*) DESC, sex) AS place
  FROM tidy GROUP BY athlete_id, sex
), careers AS (
  SELECT athlete_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT games) AS games,
         count(DISTINCT event) AS events, count(DISTINCT team) AS teams,
         count(DISTINCT (games, event, medal)) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) AS medals,
         count(DISTINCT name) > 1 OR count(DISTINCT sex) > 1 AS conflict
  FROM tidy GROUP BY athlete_id
)
SELECT c.athlete_id, n.name, s.sex, first_year, last_year, games, events, teams, medals, conflict,
       count(*) OVER (PARTITION BY n.name) - 1 AS namesakes
FROM careers c
JOIN names n ON n.athlete_id = c.athlete_id AND n.place = 1
JOIN sexes s ON s.athlete_id = c.athlete_id AND s.place = 1
