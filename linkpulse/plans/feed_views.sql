-- Parsed feed posts and counted link occurrences, in DuckDB SQL over the
-- feed_lines table. Used as a reference to check the Spark jobs: every job
-- over the feed restates its result on top of these views.
--
-- posts:     one row per feed line with status and the effective post fields
-- mentions:  one row per counted link occurrence (ok, English, keyword posts)
WITH
parsed AS (
    SELECT line_id, received_at, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j
    FROM feed_lines
),
repeated_keys AS (
    SELECT DISTINCT line_id FROM (
        SELECT p.line_id, t.parent, t.key
        FROM parsed p, json_tree(p.j) t
        WHERE p.j IS NOT NULL AND t.key IS NOT NULL
        GROUP BY p.line_id, t.parent, t.key
        HAVING count(*) > 1
    )
),
docs AS (
    SELECT p.line_id, p.received_at, p.value,
           CASE WHEN r.line_id IS NULL THEN p.j END AS j
    FROM parsed p LEFT JOIN repeated_keys r USING (line_id)
),
unwrapped AS (
    SELECT *,
           coalesce(json_type(j, '$.retweeted_status') = 'OBJECT'
                    AND len(json_keys(j, '$.retweeted_status')) > 0, false) AS is_repost
    FROM docs
),
effective AS (
    SELECT *, CASE WHEN is_repost THEN json_extract(j, '$.retweeted_status') ELSE j END AS e
    FROM unwrapped
),
posts AS (
    SELECT line_id, received_at, value, is_repost,
           CASE
             WHEN j IS NULL THEN 'malformed'
             WHEN json_type(e) <> 'OBJECT'
                  OR json_type(e, '$.text') IS NULL
                  OR json_type(e, '$.favorite_count') IS NULL
                  OR json_type(e, '$.retweet_count') IS NULL THEN 'missing_field'
             WHEN json_type(e, '$.text') <> 'VARCHAR' THEN 'bad_type'
             WHEN json_type(e, '$.extended_entities.media[0].url') IS NOT NULL
                  AND json_type(e, '$.extended_entities.media[0].url') <> 'VARCHAR' THEN 'bad_type'
             ELSE 'ok'
           END AS status,
           CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS post_id,
           CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
           CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(j, '$.timestamp_ms') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.timestamp_ms'), '[0-9]+')
                     AND TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT) <= 9223372036854775
                THEN TRY_CAST(json_extract_string(j, '$.timestamp_ms') AS BIGINT) END AS created_ms,
           CASE WHEN is_repost AND json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS original_id,
           CASE WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END AS text,
           CASE WHEN json_type(e, '$.favorite_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(e, '$.favorite_count') AS BIGINT) END AS favorite_count,
           CASE WHEN json_type(e, '$.retweet_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(e, '$.retweet_count') AS BIGINT) END AS retweet_count,
           CASE WHEN json_type(e, '$.entities.media[0].url') = 'VARCHAR'
                THEN json_extract_string(e, '$.entities.media[0].url') END AS photo_url,
           CASE WHEN json_type(e, '$.extended_entities.media[0].url') = 'VARCHAR'
                THEN json_extract_string(e, '$.extended_entities.media[0].url') END AS video_url
    FROM effective
),
ok_posts AS (
    SELECT *, text || ' ' || coalesce(video_url, 'None') AS line,
           regexp_matches(text, '(^|[^A-Za-z0-9_])([nN][bB][aA]|[mM][lL][bB]|[nN][fF][lL]|[nN][hH][lL]|[mM][lL][sS]|[sS][cC][tT][oO][pP]10)($|[^A-Za-z0-9_])') AS sports
    FROM posts WHERE status = 'ok'
),
counted AS (
    SELECT * FROM ok_posts WHERE lang = 'en' AND sports
),
line_tokens AS (
    SELECT line_id, received_at, user_id, post_id,
           list_filter(string_split_regex(line, '[ \r\n]'), lambda x: x <> '') AS toks
    FROM counted
),
mentions AS (
    SELECT line_id, received_at, user_id, post_id, CAST(pos AS INTEGER) AS position, toks[pos] AS url,
           epoch_us(received_at) // 5000000 AS batch_id
    FROM (SELECT *, unnest(generate_series(1, len(toks))) AS pos FROM line_tokens)
    WHERE strpos(toks[pos], 'https') > 0
)
