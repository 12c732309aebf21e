-- Top five teams by gold; each medal kind ranks teams by its own count.
WITH m AS (
    SELECT medal, team, count(*) AS n
    FROM athlete_events
    WHERE medal IN ('Gold', 'Silver', 'Bronze') 
    GROUP BY medal, team
), r AS (
    SELECT *, row_number() OVER (PARTITION BY medal ORDER BY n DESC, team) AS rk FROM m
)
SELECT g.team, g.n::BIGINT AS gold, s.n::BIGINT AS silver, b.n::BIGINT AS bronze
FROM (SELECT * FROM r WHERE medal = 'Gold' AND rk <= 5) g
LEFT JOIN (SELECT * FROM r WHERE medal = 'Silver' AND rk <= 5) s ON s.team = g.team
LEFT JOIN (SELECT * FROM r WHERE medal = 'Bronze' AND rk <= 5) b ON b.team = g.team
ORDER BY gold DESC, g.team
