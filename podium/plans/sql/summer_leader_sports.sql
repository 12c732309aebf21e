-- Best sports (both seasons) of the team with most Summer medal rows.
WITH leader AS (
    SELECT team FROM athlete_events
    WHERE medal IN ('Gold', 'Silver', 'Bronze') AND season = 'Summer'
    GROUP BY team ORDER BY count(*) DESC, team LIMIT 1
)
SELECT a.team, a.sport, count(*)::BIGINT AS medals
FROM athlete_events a JOIN leader l ON a.team = l.team
WHERE a.medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY a.team, a.sport
ORDER BY medals DESC, a.sport
LIMIT 5
