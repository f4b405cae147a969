-- Fan posts typed and flattened to thirteen columns, both timestamps parsed as UTC.
SELECT user_name, user_location, user_description,
       try_strptime(user_created, '%Y-%m-%d %H:%M:%S') AS user_created,
       coalesce(TRY_CAST(trunc(CASE WHEN regexp_matches(user_followers, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
          AND NOT isnan(TRY_CAST(user_followers AS DOUBLE)) AND NOT isinf(TRY_CAST(user_followers AS DOUBLE))
          THEN TRY_CAST(user_followers AS DOUBLE) END) AS BIGINT), 0) AS user_followers,
       coalesce(TRY_CAST(trunc(CASE WHEN regexp_matches(user_friends, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
          AND NOT isnan(TRY_CAST(user_friends AS DOUBLE)) AND NOT isinf(TRY_CAST(user_friends AS DOUBLE))
          THEN TRY_CAST(user_friends AS DOUBLE) END) AS BIGINT), 0) AS user_friends,
       coalesce(TRY_CAST(trunc(CASE WHEN regexp_matches(user_favourites, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
          AND NOT isnan(TRY_CAST(user_favourites AS DOUBLE)) AND NOT isinf(TRY_CAST(user_favourites AS DOUBLE))
          THEN TRY_CAST(user_favourites AS DOUBLE) END) AS BIGINT), 0) AS user_favourites,
       coalesce(lower(user_verified) = 'true', false) AS user_verified,
       try_strptime(date, '%Y-%m-%d %H:%M:%S') AS date, text,
       CASE WHEN hashtags IS NULL OR hashtags = '' THEN CAST([] AS VARCHAR[])
            ELSE list_transform(string_split(hashtags, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS hashtags, source,
       coalesce(lower(is_retweet) = 'true', false) AS is_retweet
FROM fan_posts
