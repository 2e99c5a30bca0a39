"""DuckDB reference queries for the ``steps`` plans."""

from postsieve.plans import shared_sql as sql
from postsieve.plans.moderation_sql import RESULT_ROW
from postsieve.plans.shared_sql import (
    VALIDATED_RECORDS,
    FORUM,
    MESSAGE_EXTRAS,
    TWEET_POST,
)

FILTER_LANGUAGE = "SELECT * FROM tweets WHERE lang = 'id'"
EXCLUDE_RETWEETS = "SELECT * FROM tweets WHERE is_retweet IS NOT TRUE"
FILTER_RECENT = (
    "SELECT * FROM tweets WHERE tweet_date >= fetched_at - INTERVAL 60 SECONDS"
)
NORMALIZE_TWEETS = f"SELECT {TWEET_POST} FROM tweets"

SKIP_FAILED_PAGES = """
SELECT 'submission' AS kind, page_id, status, len(data)::INT AS elements
FROM submission_pages WHERE status < 400
UNION ALL
SELECT 'comment', page_id, status, len(data)::INT FROM comment_pages WHERE status < 400"""

SCAN_REDDIT_SUBMISSIONS = f"""
WITH {FORUM} SELECT * EXCLUDE (kind, body) FROM records WHERE kind = 'submission'"""
SCAN_REDDIT_COMMENTS = f"""
WITH {FORUM} SELECT * EXCLUDE (kind, title, selftext) FROM records WHERE kind = 'comment'"""
FILTER_SUBREDDIT = f"WITH {FORUM} SELECT * FROM records WHERE subreddit = 'indonesia'"
FILTER_AFTER_CURSOR = f"""
WITH {FORUM}
SELECT records.* FROM records LEFT JOIN fetch_cursors USING (kind)
WHERE created_utc > coalesce(last_created_utc, 0)"""
OLDEST_PAGE = f"""
WITH {FORUM}
SELECT * FROM unread QUALIFY rank() OVER (PARTITION BY kind ORDER BY created_utc) <= 500"""

_FORUM_POSTS = (
    f"WITH {FORUM} SELECT {sql.FORUM_POST}, md5(text)[:16] AS message_key FROM records"
)
NORMALIZE_SUBMISSIONS = f"{_FORUM_POSTS} WHERE kind = 'submission'"
NORMALIZE_COMMENTS = f"{_FORUM_POSTS} WHERE kind = 'comment'"
UNION_SOURCES = f"{_FORUM_POSTS} UNION ALL SELECT {TWEET_POST}, NULL FROM tweets"

FORMAT_TIMESTAMPS = """
SELECT tweet_date, strftime(tweet_date, '%Y-%m-%d %H:%M:%S') AS as_created_at,
       strftime(tweet_date, '%Y-%m-%d %H:%M:%S.%f') AS as_stamp,
       strftime(tweet_date, '%Y-%m-%dT%H:%M:%SZ') AS as_search_bound
FROM tweets"""

STAMP_STAGE = """
SELECT url, fetched_at, strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') AS injected_to_raw_at
FROM tweets"""

MESSAGE_KEY = "SELECT label_id, md5(text)[:16] AS message_key FROM labelled_posts"


def _text_step_sql(step_expr: str) -> str:
    return f"SELECT label_id, {step_expr} AS text FROM labelled_posts"


def _explode_words_sql(words_expr: str) -> str:
    return f"""
SELECT label_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT label_id, {words_expr} AS words FROM labelled_posts)"""


_TOKENS = f"list_filter(regexp_split_to_array(text, '{sql.SPACE}'), lambda piece: piece <> '')"

LOWERCASE_TEXT = _text_step_sql("lower(text)")
STRIP_URLS = _text_step_sql(sql.strip_patterns("text", sql.URL))
STRIP_HASHTAGS = _text_step_sql(sql.strip_patterns("text", sql.HASHTAG))
STRIP_MENTIONS = _text_step_sql(sql.strip_patterns("text", sql.MENTION))
STRIP_NON_ALPHANUMERIC = _text_step_sql(sql.strip_patterns("text", "[^a-zA-Z0-9]"))
TOKENIZE = _explode_words_sql(_TOKENS)
JOIN_TOKENS = _text_step_sql(
    f"trim({sql.strip_patterns('text', sql.SPACE + '+')}, ' ')"
)

EXPAND_ABBREVIATIONS = f"""
WITH {sql.DICTIONARY}
SELECT label_id, word_no, coalesce(expansion, word) AS word
FROM ({_explode_words_sql(sql.tokens())}) LEFT JOIN dictionary ON word = token"""

REMOVE_STOPWORDS = f"""
SELECT label_id, row_number() OVER (PARTITION BY label_id ORDER BY word_no)::INT AS word_no, word
FROM ({_explode_words_sql(sql.tokens())}) ANTI JOIN stop_words USING (word)"""

PREDICT_HATE_SPEECH = f"""
WITH {sql.SCORED_PREPROCESSED}
SELECT partition_id, msg_offset, flagged AS is_hate_speech FROM scored"""

TAG_ATTEMPT = f"""
WITH {VALIDATED_RECORDS}
SELECT partition_id, msg_offset,
       {sql.merge_to_canonical_json(MESSAGE_EXTRAS, "MAP {'attempt': NULL::JSON}")} AS extras
FROM usable WHERE topic = 'raw'"""

FOLD_EXTRAS = f"""
WITH {VALIDATED_RECORDS}
SELECT partition_id, msg_offset, {sql.merge_to_canonical_json(MESSAGE_EXTRAS, sql.UNMAPPED_FIELDS)} AS extras
FROM usable WHERE topic = 'result'"""

TO_TABLE_ROWS = f"""
WITH {VALIDATED_RECORDS}
SELECT {RESULT_ROW}, produced_at AS injected_to_db_at FROM usable WHERE topic = 'result'"""
