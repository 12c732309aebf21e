-- The integrated medal table, as the batch job returns it from CSV files.
WITH mr AS (
    SELECT a.team, a.noc, a.year, a.medal
    FROM athlete_events a JOIN noc_regions r ON a.noc = r.noc
    WHERE a.medal IN ('Gold', 'Silver', 'Bronze')
), t AS (
    SELECT noc, year,
           count(*) FILTER (WHERE medal = 'Gold') AS gold,
           count(*) FILTER (WHERE medal = 'Silver') AS silver,
           count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
           count(*) AS total
    FROM mr GROUP BY noc, year
)
SELECT mr.team, mr.year, t.gold::BIGINT AS gold, t.silver::BIGINT AS silver,
       t.bronze::BIGINT AS bronze, t.total::BIGINT AS total
FROM mr JOIN t ON mr.noc = t.noc AND mr.year = t.year
UNION ALL
SELECT team, CAST(NULL AS INTEGER) AS year, gold, silver, bronze, total
FROM medal_standings
