-- Gold, silver, bronze and total medal rows per committee code and year.
SELECT noc, year,
       count(*) FILTER (WHERE medal = 'Gold')::BIGINT AS gold,
       count(*) FILTER (WHERE medal = 'Silver')::BIGINT AS silver,
       count(*) FILTER (WHERE medal = 'Bronze')::BIGINT AS bronze,
       count(*)::BIGINT AS total
FROM athlete_events
WHERE medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY noc, year
