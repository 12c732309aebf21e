-- The newest matching posts each daily run (2021-07-02 .. 2022-01-01) of each topic fetches.
WITH p AS (
    SELECT DISTINCT post_id, created_at, lang, is_retweet, regexp_extract_all(lower(text), '#?[\p{L}\p{N}_]+') AS words
    FROM posts
), m AS (
    SELECT DISTINCT p.post_id, p.created_at, r.topic, r.window_days, r.max_results
    FROM p, topic_rules r
    WHERE list_has_all(p.words, r.all_of)
      AND len(list_filter(r.any_of, lambda a: list_has_all(p.words, list_filter(string_split(a, ' '), lambda x: x <> '')))) > 0
      AND (r.lang IS NULL OR coalesce(p.lang = r.lang, false))
      AND NOT (r.exclude_retweets AND p.is_retweet)
), d AS (
    SELECT CAST(unnest(range(DATE '2021-07-02', DATE '2022-01-02', INTERVAL 1 DAY)) AS DATE) AS run_date
), v AS (
    SELECT m.topic, d.run_date, m.post_id, m.created_at, m.max_results,
           row_number() OVER (PARTITION BY m.topic, d.run_date ORDER BY m.created_at DESC, m.post_id DESC) AS rank
    FROM m JOIN d
      ON m.created_at < CAST(d.run_date AS TIMESTAMPTZ)
     AND m.created_at >= CAST(d.run_date AS TIMESTAMPTZ) - to_days(m.window_days)
)
SELECT topic, run_date, CAST(rank AS INTEGER) AS rank, post_id, created_at
FROM v WHERE rank <= max_results
