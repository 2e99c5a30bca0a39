"""DuckDB reference queries for ``ingestion``, excluding processing-time columns."""

from postsieve.plans.shared_sql import (
    FORUM,
    FORUM_POST,
    TWEET_POST,
    TWEET_FILTER,
    seconds,
)

INGEST_TWEETS = f"SELECT {TWEET_POST} FROM tweets WHERE {TWEET_FILTER}"
# The first incremental run processes every file, so it matches a full load.
INCREMENTAL_TWEETS = INGEST_TWEETS

_KEYED_POSTS = (
    f"WITH {FORUM} SELECT {FORUM_POST}, md5(text)[:16] AS message_key FROM unread"
)
INGEST_SUBMISSIONS = f"{_KEYED_POSTS} WHERE kind = 'submission'"
INGEST_COMMENTS = f"{_KEYED_POSTS} WHERE kind = 'comment'"

INGEST_ALL_SOURCES = (
    f"WITH {FORUM} SELECT {FORUM_POST} FROM unread UNION ALL {INGEST_TWEETS}"
)

INCREMENTAL_INGEST = f"""
WITH {FORUM},
taken AS (
    SELECT kind, created_utc, {FORUM_POST} FROM unread
    QUALIFY rank() OVER (PARTITION BY kind ORDER BY created_utc) <= 500
)
SELECT kind, text, author, link, created_at, created_utc,
       max(created_utc) OVER (PARTITION BY kind) AS new_cursor
FROM taken"""

PAGE_THROUGH_BACKLOG = f"""
WITH RECURSIVE {FORUM},
numbered AS (
    SELECT kind, created_utc,
           row_number() OVER (PARTITION BY kind ORDER BY created_utc) AS place,
           count(*) OVER (PARTITION BY kind ORDER BY created_utc) AS through,
           count(*) OVER (PARTITION BY kind) AS total
    FROM unread
),
paged(kind, page_no, cursor_before, cursor_after, records, taken) AS (
    SELECT DISTINCT kind, 0::BIGINT, 0::BIGINT, coalesce(last_created_utc, 0), 0::BIGINT, 0::BIGINT
    FROM unread LEFT JOIN fetch_cursors USING (kind)
    UNION ALL
    SELECT kind, page_no + 1, cursor_after, created_utc, through - taken, through
    FROM paged JOIN numbered USING (kind)
    WHERE taken < total AND place = least(taken + 500, total)
)
SELECT * EXCLUDE (taken) FROM paged WHERE page_no > 0"""

ADVANCE_CURSOR = f"""
WITH {FORUM},
kinds AS (SELECT kind FROM fetch_cursors UNION VALUES ('submission'), ('comment'))
SELECT kind, coalesce(max(c.last_created_utc), 0) AS old_cursor, count(created_utc) AS new_records,
       coalesce(max(created_utc), old_cursor) AS last_created_utc
FROM kinds LEFT JOIN fetch_cursors c USING (kind) LEFT JOIN unread USING (kind)
GROUP BY kind"""

TWEET_FETCH_YIELD = f"""
WITH classed AS (
    SELECT *, CASE WHEN lang IS DISTINCT FROM 'id' THEN 'language' WHEN is_retweet THEN 'retweet'
                   WHEN {TWEET_FILTER} THEN 'published' ELSE 'old' END AS outcome,
           row_number() OVER (PARTITION BY outcome, url ORDER BY fetched_at, fetch_id) AS sighting
    FROM tweets
)
SELECT fetch_id, count(*) AS returned,
       count(*) FILTER (outcome = 'language') AS other_language,
       count(*) FILTER (outcome = 'retweet') AS retweets,
       count(*) FILTER (outcome = 'old') AS too_old,
       count(*) FILTER (outcome = 'published') AS published,
       count(url) FILTER (outcome = 'published' AND sighting = 1) AS first_seen,
       strftime(min(fetched_at) - INTERVAL 60 SECONDS, '%Y-%m-%dT%H:%M:%SZ') AS search_since
FROM classed GROUP BY fetch_id"""

TWEET_COVERAGE_GAPS = f"""
SELECT lag(fetched_at) OVER (ORDER BY fetched_at) AS gap_start,
       fetched_at - INTERVAL 60 SECONDS AS gap_end,
       {seconds("gap_start", "gap_end")} AS gap_seconds
FROM (SELECT DISTINCT fetched_at FROM tweets)
QUALIFY gap_seconds > 0"""

FETCH_PAGE_HEALTH = """
WITH calls AS (
    SELECT 'submission' AS kind, fetched_at::DATE AS day, status < 400 AS good, len(data) AS size,
           list_count(data) AS filled, list_transform(data, lambda r: r.permalink) AS links
    FROM submission_pages
    UNION ALL
    SELECT 'comment', fetched_at::DATE, status < 400, len(data), list_count(data),
           list_transform(data, lambda r: r.permalink)
    FROM comment_pages
),
firsts AS (
    SELECT kind, link, min(day) AS day
    FROM (SELECT kind, day, unnest(links) AS link FROM calls WHERE good) GROUP BY kind, link
)
SELECT kind, day, count(*) AS pages, count(*) FILTER (NOT good) AS failed,
       count(*) FILTER (good AND coalesce(size, 0) = 0) AS empty_pages,
       count(*) FILTER (good AND size >= 500) AS full_pages,
       coalesce(sum(filled) FILTER (good), 0)::BIGINT AS records,
       (SELECT count(link) FROM firsts f WHERE f.kind = c.kind AND f.day = c.day) AS new_links
FROM calls c GROUP BY kind, day"""
