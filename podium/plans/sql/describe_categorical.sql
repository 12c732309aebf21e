-- count, distinct, most frequent value (ties by smallest) and its frequency per text column.
WITH e AS (
    SELECT athlete_id, name, sex,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
           team, noc, games, year, season, city, sport, event,
           CASE WHEN medal = 'NA' THEN NULL ELSE medal END AS medal
    FROM athlete_events
), u AS (
    SELECT 'name' AS column_name, name AS value FROM e
    UNION ALL
    SELECT 'sex' AS column_name, sex AS value FROM e
    UNION ALL
    SELECT 'team' AS column_name, team AS value FROM e
    UNION ALL
    SELECT 'noc' AS column_name, noc AS value FROM e
    UNION ALL
    SELECT 'games' AS column_name, games AS value FROM e
    UNION ALL
    SELECT 'season' AS column_name, season AS value FROM e
    UNION ALL
    SELECT 'city' AS column_name, city AS value FROM e
    UNION ALL
    SELECT 'sport' AS column_name, sport AS value FROM e
    UNION ALL
    SELECT 'event' AS column_name, event AS value FROM e
    UNION ALL
    SELECT 'medal' AS column_name, medal AS value FROM e
), v AS (
    SELECT column_name, value, count(*) AS cnt FROM u WHERE value IS NOT NULL GROUP BY column_name, value
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk FROM v
)
SELECT column_name, sum(cnt)::BIGINT AS count, count(*)::BIGINT AS distinct,
       max(value) FILTER (WHERE rk = 1) AS top, max(cnt) FILTER (WHERE rk = 1)::BIGINT AS freq
FROM ranked
GROUP BY column_name
