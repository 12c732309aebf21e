-- Entries and medal rows per athlete id.
SELECT athlete_id, count(*)::BIGINT AS entries,
       count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze'))::BIGINT AS all_time_total
FROM athlete_events
GROUP BY athlete_id
