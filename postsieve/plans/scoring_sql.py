"""DuckDB reference queries for the ``scoring`` plans."""

from postsieve.plans import shared_sql as sql
from postsieve.plans.shared_sql import (
    DICTIONARY,
    FLAG_COUNTS,
    HASHTAG,
    MENTION,
    SCORED_PREPROCESSED,
    SCORED_RAW,
    TERMS,
    URL,
)

CLEAN_TEXT = f"""
WITH {DICTIONARY}, {sql.cleaned("labelled_posts")}
SELECT label_id, preprocessed_text FROM cleaned"""

LOAD_ABBREVIATIONS = f"WITH {DICTIONARY} SELECT * FROM dictionary"

LOAD_STOPWORDS = f"""
WITH {DICTIONARY}
SELECT word, count(*) AS listed,
       regexp_full_match(word, '[a-z0-9]+') AND word NOT IN (SELECT token FROM dictionary)
       OR word IN (SELECT expansion FROM dictionary WHERE regexp_full_match(token, '[a-z0-9]+'))
           AS can_match
FROM stop_words GROUP BY word"""

STRIP_RETWEET_MARKER = f"""
WITH {DICTIONARY},
{sql.cleaned("tweets", "untouched", "rendered_content")},
texts AS (
    SELECT url, preprocessed_text AS by_default,
           {sql.strip_patterns("rendered_content", f"RT{sql.SPACE}")} AS text
    FROM untouched WHERE rendered_content IS NOT NULL
),
{sql.cleaned("texts")}
SELECT url, preprocessed_text, preprocessed_text <> by_default AS changed FROM cleaned"""


def _match_count_sql(pattern: str, *preceding_patterns: str) -> str:
    stripped_text = sql.strip_patterns("lower(text)", *preceding_patterns)
    return f"sum(len(regexp_extract_all({stripped_text}, '{pattern}')))::BIGINT"


CLEANING_EFFECT = f"""
WITH {SCORED_RAW},
words AS (
    SELECT type AS word_type, count(*) AS tokens, count(expansion) AS expanded,
           count(*) FILTER (coalesce(expansion, token) IN (SELECT word FROM stop_words)) AS dropped
    FROM (SELECT type, unnest({sql.tokens()}) AS token FROM raw) LEFT JOIN dictionary USING (token)
    GROUP BY type
)
SELECT type, count(*) AS posts, {_match_count_sql(URL)} AS urls, {_match_count_sql(HASHTAG, URL)} AS hashtags,
       {_match_count_sql(MENTION, URL, HASHTAG)} AS mentions, coalesce(max(tokens), 0) AS tokens,
       coalesce(max(expanded), 0) AS expanded, coalesce(max(dropped), 0) AS dropped,
       count(*) FILTER (preprocessed_text = '') AS emptied
FROM cleaned LEFT JOIN words ON type IS NOT DISTINCT FROM word_type
GROUP BY type"""

ABBREVIATION_USAGE = f"""
WITH {SCORED_RAW},
used AS (SELECT (partition_id, msg_offset) AS post, unnest({sql.tokens()}) AS token FROM raw)
SELECT token, expansion, count(post) AS uses, count(DISTINCT post) AS posts,
       expansion IN (SELECT word FROM stop_words) AS is_stop_word
FROM dictionary LEFT JOIN used USING (token) GROUP BY token, expansion"""

TFIDF_FEATURES = f"""
WITH {SCORED_PREPROCESSED}
SELECT partition_id, msg_offset, term, term_count, tfidf
FROM cleaned JOIN features USING (preprocessed_text)"""

UNKNOWN_TERMS = f"""
WITH {SCORED_RAW}
SELECT term, count(*) AS uses, count(DISTINCT (partition_id, msg_offset)) AS posts,
       count(DISTINCT (partition_id, msg_offset)) FILTER (flagged) AS flagged_posts,
       min(produced_at) AS first_seen
FROM (SELECT *, unnest({TERMS}) AS term FROM scored) ANTI JOIN model_terms USING (term)
GROUP BY term"""

VOCABULARY_COVERAGE = f"""
WITH {SCORED_RAW},
misses AS (
    SELECT day, count(*) AS uses, count(DISTINCT term) AS different
    FROM (SELECT produced_at::DATE AS day, unnest({TERMS}) AS term FROM scored)
    ANTI JOIN model_terms USING (term)
    GROUP BY day
)
SELECT day, count(*) AS posts, sum(len({TERMS}))::BIGINT AS terms,
       coalesce(max(uses), 0) AS unknown_uses, coalesce(max(different), 0) AS distinct_unknown,
       count(*) FILTER (known_terms = 0) AS blind_posts,
       1 - unknown_uses / nullif(terms, 0) AS coverage
FROM (SELECT *, produced_at::DATE AS day FROM scored) LEFT JOIN misses USING (day)
GROUP BY day"""

FLAGGED_BY_TYPE = f"""
WITH {SCORED_RAW} SELECT type, {FLAG_COUNTS}, avg(score) AS mean_score FROM scored GROUP BY type"""

SCORE_POSTS = f"""
WITH {SCORED_RAW}
SELECT partition_id, msg_offset, known_terms, score, flagged AS is_hate_speech FROM scored"""

EXPLAIN_VERDICTS = f"""
WITH {SCORED_RAW}
SELECT partition_id, msg_offset,
       row_number() OVER (
           PARTITION BY partition_id, msg_offset ORDER BY round(tfidf * weight, 9) DESC, term
       )::INT AS place,
       term, tfidf * weight AS contribution, score
FROM scored JOIN features USING (preprocessed_text)
WHERE flagged AND contribution > 0
QUALIFY place <= 3"""

REVIEW_QUEUE = f"""
WITH {SCORED_RAW}
SELECT produced_at::DATE AS day, social_media,
       row_number() OVER (
           PARTITION BY day, social_media ORDER BY round(max(score), 6) DESC, preprocessed_text
       )::INT AS place,
       preprocessed_text, min(link) AS link, count(*) AS copies, max(score) AS score
FROM scored WHERE flagged
GROUP BY day, social_media, preprocessed_text
QUALIFY place <= 50"""

_SCORED_FORUM_RECORDS = f"""{sql.FORUM}, {DICTIONARY},
texts AS (
    SELECT DISTINCT * EXCLUDE (page_id, record_no), {sql.FORUM_TEXT} AS text, {sql.THREAD} AS thread
    FROM records WHERE text IS NOT NULL
),
{sql.cleaned("texts")}, {sql.scoring_ctes()}"""

SUBREDDIT_HATE_RATES = f"""
WITH {_SCORED_FORUM_RECORDS}
SELECT subreddit, kind, {FLAG_COUNTS},
       count(DISTINCT author) FILTER (scored.flagged AND author <> '[deleted]') AS flagged_authors
FROM scored GROUP BY subreddit, kind"""

THREAD_HATE_SUMMARY = f"""
WITH {_SCORED_FORUM_RECORDS}
SELECT thread, count(*) AS comments, count(*) FILTER (flagged) AS flagged_comments,
       count(DISTINCT author) FILTER (author <> '[deleted]') AS commenters,
       min(created_utc) FILTER (flagged) AS first_flagged_utc,
       (SELECT bool_or(s.flagged) FROM scored s WHERE s.kind = 'submission' AND s.thread = c.thread)
           AS submission_flagged
FROM scored c WHERE kind = 'comment' AND thread IS NOT NULL GROUP BY thread"""

VERDICT_DRIFT = f"""
WITH {sql.STORED}, {DICTIONARY},
texts AS (
    SELECT injected_to_db_at::DATE AS day, type, text, verdict FROM annotated
    WHERE text IS NOT NULL AND verdict IS NOT NULL
),
{sql.cleaned("texts")}, {sql.scoring_ctes()}
SELECT day, type, count(*) FILTER (verdict AND flagged) AS both_flag,
       count(*) FILTER (verdict AND NOT flagged) AS only_old,
       count(*) FILTER (NOT verdict AND flagged) AS only_new,
       count(*) FILTER (NOT verdict AND NOT flagged) AS neither,
       (both_flag + neither) / count(*) AS agreement
FROM scored GROUP BY day, type"""
