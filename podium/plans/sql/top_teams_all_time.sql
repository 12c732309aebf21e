-- Teams with the most rows (or medals) in the integrated medal table.
WITH rows_ AS (
    SELECT a.team, 1 AS w
    FROM athlete_events a JOIN noc_regions r ON a.noc = r.noc
    WHERE a.medal IN ('Gold', 'Silver', 'Bronze')
    UNION ALL
    SELECT team, 1 AS w FROM medal_standings
)
SELECT team, sum(w)::BIGINT AS medals
FROM rows_
GROUP BY team
ORDER BY medals DESC, team
LIMIT 5
