-- Fan posts that tag each driver per week, and their mood.
WITH sentiments AS (
    WITH usable AS (
        SELECT text, english_text FROM (
            SELECT *, row_number() OVER (PARTITION BY text ORDER BY translated_at DESC, english_text) AS rn
            FROM translations WHERE regexp_matches(english_text, '[^\s]'))
        WHERE rn = 1
    ), english AS (
        SELECT text, coalesce(english_text, text) AS english_text
        FROM (SELECT DISTINCT text FROM fan_posts) LEFT JOIN usable USING (text)
    ), cleaned AS (
        SELECT text, english_text, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
                   english_text,
                   '(http|www)[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'),
                   '@[\p{L}\p{N}_]+', '', 'g'),
                   '[0-9#*]\x{FE0F}?\x{20E3}|\x{2139}', '', 'g'),
                   '[^\p{L}\p{N}_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.!?,]', '', 'g'),
                   '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS clean_text
        FROM english
    ), scored AS (
        SELECT text, english_text, length(clean_text) >= 3 AS has_text,
               coalesce((SELECT sum(weight) FROM (SELECT unnest(regexp_extract_all(clean_text, '\p{L}+')) AS word)
                         JOIN sentiment_lexicon ON lower(term) = lower(word)), 0) AS total
        FROM cleaned
    )
    SELECT text, english_text, CASE WHEN has_text THEN CAST(total AS BIGINT) END AS score,
           CASE WHEN NOT has_text THEN 'no text' WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative'
                ELSE 'neutral' END AS sentiment
    FROM scored
), dated AS (
    SELECT row_number() OVER () AS post, text, CAST(date_trunc('week', try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS DATE) AS week
    FROM fan_posts
), tagged AS (
    SELECT post, text, week, lower(unnest(regexp_extract_all(text, '#([\p{L}\p{N}_]+)', 1))) AS tag
    FROM dated WHERE week IS NOT NULL
), pairs AS (
    SELECT DISTINCT post, text, week, driver
    FROM tagged JOIN (SELECT DISTINCT name_acronym AS driver FROM race_drivers) ON lower(driver) = tag
)
SELECT driver, week, count(*) AS posts, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral, count(*) FILTER (sentiment = 'negative') AS negative,
       (count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')) / count(*) AS mood
FROM pairs JOIN sentiments USING (text) GROUP BY driver, week
