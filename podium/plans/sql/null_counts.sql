-- Missing values per column of the raw entries.
SELECT 'athlete_id' AS column_name, count(*) FILTER (WHERE athlete_id IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE athlete_id IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE name IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'sex' AS column_name, count(*) FILTER (WHERE sex IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE sex IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL OR isnan(age))::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE age IS NULL OR isnan(age))::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'height' AS column_name, count(*) FILTER (WHERE height IS NULL OR isnan(height))::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE height IS NULL OR isnan(height))::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'weight' AS column_name, count(*) FILTER (WHERE weight IS NULL OR isnan(weight))::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE weight IS NULL OR isnan(weight))::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'team' AS column_name, count(*) FILTER (WHERE team IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE team IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'noc' AS column_name, count(*) FILTER (WHERE noc IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE noc IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'games' AS column_name, count(*) FILTER (WHERE games IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE games IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'year' AS column_name, count(*) FILTER (WHERE year IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE year IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'season' AS column_name, count(*) FILTER (WHERE season IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE season IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE city IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'sport' AS column_name, count(*) FILTER (WHERE sport IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE sport IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'event' AS column_name, count(*) FILTER (WHERE event IS NULL)::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE event IS NULL)::BIGINT AS present FROM athlete_events
UNION ALL
SELECT 'medal' AS column_name, count(*) FILTER (WHERE medal IS NULL OR medal = 'NA')::BIGINT AS missing, count(*)::BIGINT - count(*) FILTER (WHERE medal IS NULL OR medal = 'NA')::BIGINT AS present FROM athlete_events
