-- Medal rows whose code is in the region lookup, with the region.
SELECT a.team, a.noc, a.year, a.medal, r.region
FROM athlete_events a
JOIN noc_regions r ON a.noc = r.noc
WHERE a.medal IN ('Gold', 'Silver', 'Bronze')
