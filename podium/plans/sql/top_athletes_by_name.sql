-- Names with the most medal rows (namesakes merge).
SELECT name, count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze'))::BIGINT AS all_time_total
FROM athlete_events
GROUP BY name
ORDER BY all_time_total DESC, name
LIMIT 10
