-- Each column's name, position and Spark SQL type, with row, column and cell counts.
WITH meta(column_name, position, data_type) AS (VALUES
    ('athlete_id', 1, 'bigint'),
    ('name', 2, 'string'),
    ('sex', 3, 'string'),
    ('age', 4, 'double'),
    ('height', 5, 'double'),
    ('weight', 6, 'double'),
    ('team', 7, 'string'),
    ('noc', 8, 'string'),
    ('games', 9, 'string'),
    ('year', 10, 'int'),
    ('season', 11, 'string'),
    ('city', 12, 'string'),
    ('sport', 13, 'string'),
    ('event', 14, 'string'),
    ('medal', 15, 'string')
), n AS (SELECT count(*) AS row_count FROM athlete_events)
SELECT column_name, position::INTEGER AS position, data_type, row_count::BIGINT AS row_count,
       15::BIGINT AS column_count, (row_count * 15)::BIGINT AS cell_count
FROM meta, n
ORDER BY position
