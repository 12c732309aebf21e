-- count, mean, sample std, min, interpolated quartiles and max per numeric column.
WITH e AS (
    SELECT athlete_id, name, sex,
           CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
           CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
           CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
           team, noc, games, year, season, city, sport, event,
           CASE WHEN medal = 'NA' THEN NULL ELSE medal END AS medal
    FROM athlete_events
), u AS (
    SELECT sex, sport, 'athlete_id' AS column_name, CAST(athlete_id AS DOUBLE) AS value FROM e
    UNION ALL
    SELECT sex, sport, 'age' AS column_name, CAST(age AS DOUBLE) AS value FROM e
    UNION ALL
    SELECT sex, sport, 'height' AS column_name, CAST(height AS DOUBLE) AS value FROM e
    UNION ALL
    SELECT sex, sport, 'weight' AS column_name, CAST(weight AS DOUBLE) AS value FROM e
    UNION ALL
    SELECT sex, sport, 'year' AS column_name, CAST(year AS DOUBLE) AS value FROM e
)
SELECT sex, sport, column_name, count(value)::BIGINT AS count, (avg(value)) AS mean,
       (stddev_samp(value)) AS std, min(value) AS min,
       (quantile_cont(value, 0.25)) AS p25, (quantile_cont(value, 0.5)) AS p50,
       (quantile_cont(value, 0.75)) AS p75, max(value) AS max
FROM u
GROUP BY sex, sport, column_name
