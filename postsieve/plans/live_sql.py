"""DuckDB reference queries for the final state of each streaming plan in ``live``."""

from postsieve.plans import shared_sql as sql
from postsieve.plans.ingestion_sql import INGEST_TWEETS
from postsieve.plans.shared_sql import STORED

TOPIC_THROUGHPUT = """
SELECT topic, date_trunc('minute', produced_at) AS minute_start,
       count(*) - count(transport_error) AS messages,
       coalesce(sum(octet_length(value)) FILTER (transport_error IS NULL), 0)::BIGINT
           AS total_bytes,
       count(transport_error) AS errors
FROM topic_records GROUP BY topic, minute_start"""

STREAM_HATE_RATE = f"""
WITH {sql.SCORED_RAW}
SELECT social_media, date_trunc('hour', {sql.timestamp(sql.string("created_at"))}) AS hour_start,
       {sql.FLAG_COUNTS}
FROM scored WHERE hour_start IS NOT NULL AND json_type(message, '$.extras.attempt') IS NULL
GROUP BY social_media, hour_start"""

STREAM_UNIQUE_TWEETS = (
    f"SELECT DISTINCT link, author, text, created_at FROM ({INGEST_TWEETS})"
)

STREAM_OFFENDER_ALERTS = f"""
WITH {STORED},
struck AS (
    SELECT DISTINCT social_media, author, created_at FROM live
    WHERE flagged AND known_author IS NOT NULL
)
SELECT s.*, count(*) AS strikes, min(e.created_at) AS first_strike_at
FROM struck s JOIN struck e
  ON e.social_media IS NOT DISTINCT FROM s.social_media AND e.author = s.author
 AND e.created_at <= s.created_at AND e.created_at > s.created_at - INTERVAL 24 HOURS
GROUP BY ALL HAVING strikes >= 3"""

STREAM_HATEFUL_SESSIONS = f"""
WITH {STORED},
marked AS (
    SELECT *, created_at > lag(created_at) OVER account + INTERVAL 30 MINUTES AS opens
    FROM live WHERE created_at IS NOT NULL AND known_author IS NOT NULL
    WINDOW account AS (PARTITION BY social_media, author ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER account AS burst FROM marked
    WINDOW account AS (PARTITION BY social_media, author ORDER BY created_at)
)
SELECT social_media, author, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS posts, count(*) FILTER (numbered.flagged) AS flagged
FROM numbered GROUP BY social_media, author, burst HAVING bool_or(numbered.flagged)"""

STREAM_TRENDING_HASHTAGS = f"""
WITH {STORED},
used AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, created_at) AS quarter,
           unnest({sql.HASHTAGS}) AS hashtag
    FROM live WHERE flagged AND created_at IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, hashtag)::INT AS place,
       hashtag, count(*) AS flagged_posts
FROM (SELECT quarter - to_minutes(unnest([0, 15, 30, 45])) AS window_start, hashtag FROM used)
GROUP BY window_start, hashtag QUALIFY place <= 5"""

STREAM_FLAGGED_REPLIES = f"""
WITH {sql.FORUM}, {sql.DICTIONARY},
threaded AS (SELECT *, body AS text, {sql.THREAD} AS thread FROM records),
{sql.cleaned("threaded")}, {sql.scoring_ctes()}
SELECT DISTINCT thread, c.permalink AS comment_permalink, c.author AS comment_author,
       s.author AS submission_author, c.created_utc - s.created_utc AS delay_seconds
FROM scored c JOIN threaded s USING (thread)
WHERE c.body IS NOT NULL AND c.flagged AND s.kind = 'submission'
  AND delay_seconds BETWEEN 0 AND 86400"""
