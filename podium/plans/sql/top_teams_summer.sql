-- Teams with the most medal rows in Summer Games, ties by team.
SELECT team, count(*)::BIGINT AS medals
FROM athlete_events
WHERE medal IN ('Gold', 'Silver', 'Bronze') AND season = 'Summer'
GROUP BY team
ORDER BY medals DESC, team
LIMIT 5
