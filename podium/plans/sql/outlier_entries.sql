-- Entries meeting each outlier rule on raw measures.
WITH e AS (
    SELECT athlete_id, name, sex,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
           team, noc, games, year, season, city, sport, event,
           CASE WHEN medal = 'NA' THEN NULL ELSE medal END AS medal
    FROM athlete_events
)
SELECT 'height_gt_200' AS rule, * FROM e WHERE height > 200
UNION ALL
SELECT 'height_lt_140' AS rule, * FROM e WHERE height < 140
UNION ALL
SELECT 'weight_gt_175' AS rule, * FROM e WHERE weight > 175
UNION ALL
SELECT 'age_gt_40' AS rule, * FROM e WHERE age > 40
