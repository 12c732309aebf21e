SELECT team, CAST(place AS INTEGER) AS place, sport, medals, share
FROM (
  SELECT team, sport, count(*) AS medals,
         count(*) / sum(count(*)) OVER (PARTITION BY team) AS share,
         row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, sport) AS place
  FROM athlete_events
  WHERE medal IN ('Gold', 'Silver', 'Bronze')
  GROUP BY team, sport
)
WHERE place <= 5
