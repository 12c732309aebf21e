-- Teams with the most medal rows in Athletics, ties by team.
SELECT team, count(*)::BIGINT AS medals
FROM athlete_events
WHERE medal IN ('Gold', 'Silver', 'Bronze') AND sport = 'Athletics'
GROUP BY team
ORDER BY medals DESC, team
LIMIT 10
