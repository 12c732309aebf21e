-- Medal rows per region with a name, and how many committee codes won them.
SELECT r.region,
       count(*) FILTER (WHERE a.medal = 'Gold')::BIGINT AS gold,
       count(*) FILTER (WHERE a.medal = 'Silver')::BIGINT AS silver,
       count(*) FILTER (WHERE a.medal = 'Bronze')::BIGINT AS bronze,
       count(*)::BIGINT AS total,
       count(DISTINCT a.noc)::BIGINT AS codes
FROM athlete_events a
JOIN noc_regions r ON a.noc = r.noc
WHERE a.medal IN ('Gold', 'Silver', 'Bronze') AND r.region IS NOT NULL
GROUP BY r.region
ORDER BY total DESC, r.region
