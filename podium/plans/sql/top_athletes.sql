-- Best distinct (name, total, team) triples.
WITH t AS (
    SELECT name, count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze'))::BIGINT AS all_time_total
    FROM athlete_events GROUP BY name
)
SELECT DISTINCT a.name, t.all_time_total, a.team
FROM athlete_events a JOIN t ON a.name = t.name
ORDER BY all_time_total DESC, name, team
LIMIT 10
