-- Per-year entries, medals and running medals of the ten athletes with most rows.
WITH top_ AS (
    SELECT athlete_id FROM athlete_events
    GROUP BY athlete_id ORDER BY count(*) DESC, athlete_id LIMIT 10
), y AS (
    SELECT a.athlete_id, a.year, min(a.name) AS name, count(*)::BIGINT AS entries,
           count(*) FILTER (WHERE a.medal IN ('Gold', 'Silver', 'Bronze'))::BIGINT AS medals
    FROM athlete_events a JOIN top_ USING (athlete_id)
    GROUP BY a.athlete_id, a.year
)
SELECT athlete_id, min(name) OVER (PARTITION BY athlete_id) AS name, year, entries, medals,
       sum(medals) OVER (PARTITION BY athlete_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
           AS medals_to_date
FROM y
ORDER BY athlete_id, year
