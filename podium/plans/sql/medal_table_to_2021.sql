-- All-time medals per region name, the 2021 standings matched to regions by the words of the team's name.
WITH words AS (
    SELECT DISTINCT region, ' ' || array_to_string(regexp_extract_all(lower(region), '[\p{L}\p{N}]+'), ' ') || ' ' AS phrase,
           len(regexp_extract_all(lower(region), '[\p{L}\p{N}]+')) AS n
    FROM noc_regions WHERE region IS NOT NULL
), matched AS (
    SELECT s.team, min_by(w.region, (-w.n, w.region)) AS region
    FROM medal_standings s JOIN words w
      ON w.n > 0 AND contains(' ' || array_to_string(regexp_extract_all(lower(s.team), '[\p{L}\p{N}]+'), ' ') || ' ', w.phrase)
    GROUP BY s.team
), won AS (
    SELECT DISTINCT coalesce(r.region, r.noc) AS name, games, event, team, medal
    FROM athlete_events e JOIN noc_regions r ON e.noc = r.noc WHERE medal IN ('Gold', 'Silver', 'Bronze')
), every AS (
    SELECT name, (medal = 'Gold')::BIGINT AS gold, (medal = 'Silver')::BIGINT AS silver, (medal = 'Bronze')::BIGINT AS bronze, 0 AS total_2021 FROM won
    UNION ALL
    SELECT coalesce(m.region, s.team), gold, silver, bronze, total FROM medal_standings s LEFT JOIN matched m ON s.team = m.team
), summed AS (
    SELECT name, sum(gold)::BIGINT AS gold, sum(silver)::BIGINT AS silver, sum(bronze)::BIGINT AS bronze, sum(total_2021)::BIGINT AS total_2021
    FROM every GROUP BY name
)
SELECT name, gold, silver, bronze, gold + silver + bronze AS total, total_2021, rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS place
FROM summed WHERE gold + silver + bronze > 0
