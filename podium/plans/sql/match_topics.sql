-- (post, topic) pairs where the post meets the topic's word, language and repost rules.
WITH p AS (
    SELECT DISTINCT post_id, lang, is_retweet, regexp_extract_all(lower(text), '#?[\p{L}\p{N}_]+') AS words
    FROM posts
)
SELECT DISTINCT p.post_id, r.topic
FROM p, topic_rules r
WHERE list_has_all(p.words, r.all_of)
  AND len(list_filter(r.any_of, lambda a: list_has_all(p.words, list_filter(string_split(a, ' '), lambda x: x <> '')))) > 0
  AND (r.lang IS NULL OR coalesce(p.lang = r.lang, false))
  AND NOT (r.exclude_retweets AND p.is_retweet)
