-- For every year, the summary of all present values of that year's and earlier entries.
WITH u AS (
    SELECT year, unnest(['height', 'weight', 'age']) AS column_name, unnest([height, weight, age]) AS value
    FROM athlete_events
), v AS (
    SELECT year, column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM u
), y AS (
    SELECT year, column_name, count(value) AS added FROM v GROUP BY ALL
)
SELECT y.year, y.column_name, any_value(y.added)::BIGINT AS added, count(value)::BIGINT AS count,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM y JOIN v ON v.column_name = y.column_name AND v.year <= y.year
GROUP BY y.year, y.column_name
