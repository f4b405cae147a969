-- Every hashtag item of every post, with its position from 0.
WITH t AS (
    SELECT date, CASE WHEN hashtags IS NULL OR hashtags = '' THEN CAST([] AS VARCHAR[])
            ELSE list_transform(string_split(hashtags, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS tags FROM fan_posts
), n AS (
    SELECT date, tags, unnest(generate_series(1, len(tags))) AS i FROM t WHERE len(tags) > 0
)
SELECT date, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS hashtag FROM n
