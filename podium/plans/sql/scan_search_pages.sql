-- One row per hit of each saved search page.
SELECT page_id, topic, CAST(run_ts AS DATE) AS run_date, fetched_at,
       CAST(i AS INTEGER) AS position, data[i].id AS post_id, data[i].author_id AS author_id, data[i].text AS text
FROM (SELECT *, unnest(range(1, len(data) + 1)) AS i FROM post_pages WHERE data IS NOT NULL)
