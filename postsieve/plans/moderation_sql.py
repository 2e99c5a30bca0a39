"""DuckDB reference queries for ``moderation``, excluding processing-time columns."""

from postsieve.plans import shared_sql as sql
from postsieve.plans.ingestion_sql import INGEST_ALL_SOURCES
from postsieve.plans.shared_sql import (
    VALIDATED_RECORDS,
    DICTIONARY,
    NEW_VERDICT,
    UNMAPPED_FIELDS,
    MESSAGE_EXTRAS,
    SCORED_PREPROCESSED,
    SCORED_RAW,
    STORED,
)

PREPROCESS_POSTS = f"""
WITH {SCORED_RAW} SELECT partition_id, msg_offset, link, text, preprocessed_text FROM cleaned"""

CLASSIFY_POSTS = f"""
WITH {SCORED_PREPROCESSED}
SELECT partition_id, msg_offset, {sql.select_string_fields("link")}, preprocessed_text, flagged AS is_hate_speech
FROM scored"""

RESULT_ROW = f"""
    {sql.select_string_fields(*sql.TABLE_TEXTS)}, {sql.merge_to_canonical_json(MESSAGE_EXTRAS, UNMAPPED_FIELDS)} AS extras,
    {sql.select_timestamp_fields(*sql.TABLE_TIMES)}"""
MATERIALIZE_RESULTS = (
    f"WITH {VALIDATED_RECORDS} SELECT {RESULT_ROW} FROM usable WHERE topic = 'result'"
)
MATERIALIZE_TO_SQL = MATERIALIZE_RESULTS

_CLASSIFIED_ROW = f"""
    {sql.select_string_fields(*sql.TABLE_TEXTS[:-1])}, preprocessed_text,
    {sql.merge_to_canonical_json(MESSAGE_EXTRAS, UNMAPPED_FIELDS, NEW_VERDICT)} AS extras,
    {sql.select_timestamp_fields("created_at", "injected_to_raw_at")}"""
MODERATE_STREAM = f"WITH {SCORED_RAW} SELECT {_CLASSIFIED_ROW} FROM scored"


def _build_services_query(backlog_sql: str) -> str:
    return f"""
WITH {VALIDATED_RECORDS}, {DICTIONARY},
waiting AS ({backlog_sql}),
raw AS (SELECT message, {sql.select_string_fields("text")} FROM waiting WHERE topic = 'raw'),
{sql.cleaned("raw")},
unjudged AS (
    SELECT message, preprocessed_text FROM cleaned
    UNION ALL
    SELECT message, {sql.select_string_fields("preprocessed_text")} FROM waiting WHERE topic = 'preprocessed'
),
{sql.scoring_ctes("unjudged")}
SELECT {_CLASSIFIED_ROW} FROM scored
UNION ALL
SELECT * EXCLUDE (injected_to_preprocessed_at, injected_to_result_at)
FROM (SELECT {RESULT_ROW} FROM waiting WHERE topic = 'result')"""


MODERATE_STAGED = _build_services_query("SELECT * FROM usable")

RESTART_SERVICES = _build_services_query("""
    SELECT * FROM usable JOIN group_offsets USING (topic, partition_id)
    WHERE msg_offset >= next_offset AND (group_id, topic) IN (
        ('preprocessor', 'raw'), ('analyzer', 'preprocessed'), ('materializer', 'result')
    )""")

MODERATE_SOURCES = f"""
WITH posts AS ({INGEST_ALL_SOURCES}), {DICTIONARY}, {sql.cleaned("posts")}, {sql.scoring_ctes()}
SELECT author, link, social_media, type, text, preprocessed_text,
       {sql.merge_to_canonical_json(NEW_VERDICT)} AS extras, {sql.timestamp("created_at")} AS created_at
FROM scored WHERE text IS NOT NULL"""

REPLAY_POSTS = f"""
WITH {VALIDATED_RECORDS}
SELECT partition_id, msg_offset, unnest([0, 1]) AS copy_no,
       {sql.select_string_fields("text", "link", "created_at")},
       {sql.merge_to_canonical_json(MESSAGE_EXTRAS, "MAP {'attempt': to_json('r1')}")} AS extras
FROM routed
WHERE topic = 'raw' AND transport_error IS NULL AND json_type(message) = 'OBJECT'
  AND coalesce(json_type(message, '$.extras'), 'NULL') IN ('NULL', 'OBJECT')"""

REPLAY_AND_MEASURE = f"""
WITH {VALIDATED_RECORDS}
SELECT unnest(['preprocess', 'classify', 'store', 'total']) AS hop, count(*) AS posts
FROM usable WHERE topic = 'raw'"""

RESCORE_STORED_POSTS = f"""
WITH {DICTIONARY},
texts AS (SELECT * EXCLUDE (preprocessed_text) FROM stored_posts WHERE text IS NOT NULL),
{sql.cleaned("texts")}, {sql.scoring_ctes()}
SELECT * FROM stored_posts WHERE text IS NULL
UNION ALL BY NAME
SELECT * EXCLUDE (known_terms, score, flagged) REPLACE (
    {sql.merge_to_canonical_json(sql.fields("if(json_valid(extras), extras, NULL)"), NEW_VERDICT)} AS extras
) FROM scored"""

BACKFILL_MISSING_POSTS = f"""
WITH {SCORED_RAW},
firsts AS (
    SELECT * FROM scored ANTI JOIN stored_posts USING (link) WHERE link IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY produced_at, partition_id, msg_offset) = 1
)
SELECT link, partition_id, msg_offset, author, text, preprocessed_text, extras, created_at
FROM (SELECT partition_id, msg_offset, {_CLASSIFIED_ROW} FROM firsts)"""

UPSERT_LATEST_POSTS = f"""
WITH {STORED},
versions AS (
    SELECT link, author, text, flagged, injected_to_raw_at FROM annotated
    UNION ALL
    SELECT link, author, text, coalesce({sql.boolean("is_hate_speech", "extras")}, false),
           injected_to_raw_at
    FROM ({MATERIALIZE_RESULTS})
)
SELECT * FROM versions WHERE link IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY link ORDER BY injected_to_raw_at DESC, flagged DESC, text DESC, author DESC
) = 1"""

PUBLISH_VERDICT_TABLE = f"""
WITH {STORED}
SELECT injected_to_db_at::DATE AS day, link, author, type, text, created_at, injected_to_db_at,
       verdict AS is_hate_speech, run AS attempt, is_replay, copies
FROM (SELECT *, count(*) AS copies FROM annotated GROUP BY ALL)"""

TRACE_POSTS = f"""
WITH {SCORED_RAW}
SELECT partition_id, msg_offset, target, NULL AS reason, link,
       if(target = 'preprocessed', NULL, flagged) AS is_hate_speech
FROM (SELECT *, unnest(['preprocessed', 'result', 'db']) AS target FROM scored)
UNION ALL
SELECT partition_id, msg_offset, 'dead_letter', reason, NULL, NULL
FROM routed WHERE topic = 'raw' AND reason IS NOT NULL"""
