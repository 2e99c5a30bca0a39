"""DuckDB reference queries for ``abuse``, plus exact baselines for plans SQL cannot express."""

from postsieve.plans.shared_sql import FLAG_COUNTS, HASHTAGS, MENTIONED, STORED

DAILY_HATE_RATE = f"""
WITH {STORED},
days AS (
    SELECT social_media, created_at::DATE AS day, {FLAG_COUNTS}
    FROM live WHERE created_at IS NOT NULL GROUP BY social_media, day
)
SELECT *, sum(flagged) OVER week / sum(posts) OVER week AS rate_7d FROM days
WINDOW week AS (PARTITION BY social_media ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)"""

HATE_SPIKES = f"""
WITH {STORED},
hours AS (
    SELECT social_media, date_trunc('hour', created_at) AS hour_start, count(*) AS flagged
    FROM live WHERE live.flagged AND created_at IS NOT NULL GROUP BY social_media, hour_start
)
SELECT *, coalesce(sum(flagged) OVER (
           PARTITION BY social_media ORDER BY hour_start
           RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ), 0) / 24 AS baseline
FROM hours
QUALIFY flagged >= 5 AND flagged >= round(3 * baseline, 9)
    AND hour_start >= min(hour_start) OVER (PARTITION BY social_media) + INTERVAL 24 HOURS"""

TOP_FLAGGED_AUTHORS = f"""
WITH {STORED},
authors AS (
    SELECT social_media, author, count(DISTINCT link) AS posts,
           count(DISTINCT link) FILTER (live.flagged) AS flagged,
           max(created_at) FILTER (live.flagged) AS last_flagged_at
    FROM live WHERE link IS NOT NULL AND known_author IS NOT NULL GROUP BY social_media, author
)
SELECT social_media,
       row_number() OVER (PARTITION BY social_media ORDER BY flagged DESC, author)::INT AS place,
       author, posts, flagged, flagged / posts AS flagged_rate, last_flagged_at
FROM authors WHERE flagged > 0 QUALIFY place <= 100"""

HASHTAG_HATE_RATES = f"""
WITH {STORED}
SELECT hashtag, {FLAG_COUNTS}, count(DISTINCT author) AS authors
FROM (SELECT *, unnest({HASHTAGS}) AS hashtag FROM live) GROUP BY hashtag"""

MENTION_TARGETS = f"""
WITH {STORED}
SELECT social_media, target, count(*) AS posts, count(*) FILTER (m.flagged) AS flagged,
       count(DISTINCT known_author) FILTER (m.flagged) AS flagging_authors
FROM (SELECT *, unnest({MENTIONED}) AS target FROM live) m
WHERE target IS DISTINCT FROM lower(author)
GROUP BY social_media, target HAVING bool_or(m.flagged)"""

FLAGGED_TERM_ODDS = f"""
WITH {STORED},
texts AS (
    SELECT flagged, list_distinct(string_split(preprocessed_text, ' ')) AS words,
           count(*) FILTER (flagged) OVER () AS f, count(*) FILTER (NOT flagged) OVER () AS u
    FROM live WHERE preprocessed_text IS NOT NULL
)
SELECT word, count(*) FILTER (flagged) AS flagged_posts,
       count(*) FILTER (NOT flagged) AS other_posts,
       (flagged_posts + 0.5) / (max(f) - flagged_posts + 0.5)
           / ((other_posts + 0.5) / (max(u) - other_posts + 0.5)) AS odds_ratio
FROM (SELECT flagged, f, u, unnest(words) AS word FROM texts)
WHERE word <> '' GROUP BY word HAVING count(*) >= 5"""

COPIED_TEXT_CAMPAIGNS = f"""
WITH {STORED}
SELECT preprocessed_text, count(*) AS posts, count(*) FILTER (live.flagged) AS flagged,
       count(DISTINCT (social_media, author)) FILTER (known_author IS NOT NULL) AS accounts,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM live WHERE preprocessed_text <> ''
GROUP BY preprocessed_text HAVING accounts >= 3 AND bool_or(live.flagged)"""

FLAGGED_MENTION_GROUPS = f"""
WITH RECURSIVE {STORED},
mentions AS (
    SELECT lower(author) AS account, unnest({MENTIONED}) AS other
    FROM live WHERE flagged AND social_media = 'twitter'
),
tied AS (
    SELECT * FROM (SELECT account, other FROM mentions UNION SELECT other, account FROM mentions)
    WHERE account <> other
),
reached(account, name) AS (
    SELECT account, account FROM tied
    UNION
    SELECT other, name FROM reached JOIN tied USING (account) WHERE name < other
)
SELECT account, min(name) AS group_name, count(*) OVER (PARTITION BY group_name) AS group_size,
       (SELECT count(*) FROM tied WHERE tied.account = reached.account) AS neighbours
FROM reached GROUP BY account"""

MENTIONS_BY_TWEET = f"""
WITH {STORED}
SELECT lower(author) AS account, flagged, coalesce({MENTIONED}, []) AS mentioned
FROM live WHERE social_media = 'twitter' AND author IS NOT NULL"""

FLAGGED_TEXTS_BY_DAY = f"""
WITH {STORED}
SELECT created_at::DATE AS day, count(*) AS posts
FROM live WHERE flagged AND preprocessed_text IS NOT NULL GROUP BY day"""

EXACT_DISTINCT_AUTHORS = f"""
WITH {STORED}
SELECT social_media, period, count(*) AS posts, count(DISTINCT author) AS authors,
       count(DISTINCT author) FILTER (flagged) AS flagged_authors
FROM (SELECT *, unnest([created_at::DATE::VARCHAR, 'all']) AS period FROM live)
WHERE created_at IS NOT NULL AND known_author IS NOT NULL GROUP BY ALL"""

EXACT_FLAGGED_WORD_USES = f"""
WITH {STORED}
SELECT word, count(*) AS uses
FROM (SELECT unnest(string_split(preprocessed_text, ' ')) AS word FROM live WHERE flagged)
WHERE word <> '' GROUP BY word"""
