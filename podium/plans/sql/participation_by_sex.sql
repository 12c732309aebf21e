-- Entry rows per sport split by sex.
SELECT sport,
       count(*) FILTER (WHERE sex = 'M')::BIGINT AS males,
       count(*) FILTER (WHERE sex = 'F')::BIGINT AS females
FROM athlete_events
GROUP BY sport
ORDER BY males DESC, sport
