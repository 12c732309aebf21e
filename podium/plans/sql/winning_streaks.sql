-- Longest stretches of an event's consecutive editions that one committee won.
WITH editions AS (
    SELECT event, games, row_number() OVER (PARTITION BY event ORDER BY min(year), games) AS edition,
           count(*) OVER (PARTITION BY event) AS editions
    FROM athlete_events GROUP BY event, games
), won AS (
    SELECT DISTINCT event, noc, games, edition, editions
    FROM athlete_events JOIN editions USING (event, games) WHERE medal = 'Gold'
), starts AS (
    SELECT * FROM won w WHERE NOT EXISTS (FROM won p WHERE p.event = w.event AND p.noc = w.noc AND p.edition = w.edition - 1)
), ends AS (
    SELECT * FROM won w WHERE NOT EXISTS (FROM won n WHERE n.event = w.event AND n.noc = w.noc AND n.edition = w.edition + 1)
)
SELECT s.event, s.noc, s.games AS first_games, arg_min(e.games, e.edition) AS last_games,
       (min(e.edition) - s.edition + 1)::BIGINT AS wins, min(e.edition) = s.editions AS current
FROM starts s JOIN ends e ON e.event = s.event AND e.noc = s.noc AND e.edition >= s.edition
GROUP BY s.event, s.noc, s.games, s.edition, s.editions
HAVING wins >= 2
