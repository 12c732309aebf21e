SELECT (place - 1) // 10 + 1 AS page, place, athlete_id, name, medals
FROM (
  SELECT athlete_id, min(name) AS name, medals,
         row_number() OVER (ORDER BY medals DESC, athlete_id) AS place
  FROM (
    SELECT athlete_id, name,
           count(*) FILTER (medal IN ('Gold', 'Silver', 'Bronze')) OVER (PARTITION BY athlete_id) AS medals
    FROM athlete_events
  )
  WHERE medals > 0
  GROUP BY athlete_id, medals
)
