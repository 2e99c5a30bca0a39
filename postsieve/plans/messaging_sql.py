"""DuckDB reference queries for ``messaging``, excluding nondeterministic columns."""

from postsieve.plans import shared_sql as sql
from postsieve.plans.shared_sql import VALIDATED_RECORDS, MESSAGE_EXTRAS, RAW, STORED

_VALUE_BYTES = "coalesce(octet_length(value), 0)"

ROUTE_ERRORS = f"WITH {VALIDATED_RECORDS} SELECT topic, partition_id, msg_offset, reason FROM routed"

_UNKNOWN_FIELDS = sql.fields(
    "message", (*sql.TABLE_TEXTS, *sql.TABLE_TIMES, "extras", "is_hate_speech")
)
DECODE_MESSAGES = f"""
WITH {VALIDATED_RECORDS}
SELECT topic, partition_id, msg_offset, json_type(message) IS DISTINCT FROM 'OBJECT' AS corrupt,
       {sql.select_string_fields(*sql.TABLE_TEXTS)}, {sql.boolean("is_hate_speech")} AS is_hate_speech,
       {sql.select_timestamp_fields(*sql.TABLE_TIMES)},
       if(json_type(message, '$.extras') = 'OBJECT', {sql.merge_to_canonical_json(MESSAGE_EXTRAS)}, NULL) AS extras,
       if(corrupt, NULL, {sql.merge_to_canonical_json(_UNKNOWN_FIELDS)}) AS rest
FROM routed"""

ENCODE_MESSAGES = f"""
WITH {STORED}
SELECT 11 + (json_type(parsed, '$.is_hate_speech') IS NOT NULL)::INT AS key_count, link, text,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(injected_to_result_at, '%Y-%m-%d %H:%M:%S.%f') AS injected_to_result_at,
       (parsed -> '$.is_hate_speech')::VARCHAR AS verdict,
       {sql.merge_to_canonical_json(sql.fields("parsed", ("is_hate_speech",)))} AS extras
FROM annotated"""

RESUME_STREAM = f"""
SELECT group_id, topic, partition_id, msg_offset, {_VALUE_BYTES} AS value_bytes
FROM (SELECT DISTINCT group_id, topic FROM group_offsets)
JOIN topic_records USING (topic)
LEFT JOIN group_offsets USING (group_id, topic, partition_id)
WHERE coalesce(msg_offset >= next_offset, starts_with(group_id, 'multiplier'))"""

STREAM_GROUP_COUNTS = f"""
WITH totals AS (
    SELECT group_id, topic, count(msg_offset) - count(transport_error) AS messages
    FROM ({RESUME_STREAM}) JOIN topic_records USING (topic, partition_id, msg_offset)
    RIGHT JOIN (SELECT DISTINCT group_id, topic FROM group_offsets) USING (group_id, topic)
    GROUP BY group_id, topic
)
SELECT group_id, topic, 'total' AS report, messages FROM totals
UNION ALL SELECT group_id, topic, 'progress', unnest(range(100, messages + 1, 100)) FROM totals"""

PYTHON_STAGE = f"""
WITH {RAW},
copies AS (
    SELECT *, generate_subscripts(hosts, 1)::INT AS output_no, lower(unnest(hosts)) AS host
    FROM (
        SELECT *, regexp_extract_all(text, '[hH][tT][tT][pP][sS]?://([A-Za-z0-9.-]+)', 1) AS hosts
        FROM raw WHERE {sql.string("author")} IS NOT NULL
    )
)
SELECT partition_id, msg_offset, output_no, false AS failed, link,
       if(json_type(message, '$.extras') = 'OBJECT', {sql.merge_to_canonical_json(MESSAGE_EXTRAS)}, NULL) AS extras,
       {sql.merge_to_canonical_json(_UNKNOWN_FIELDS, "MAP {'shared_host': to_json(host)}")} AS rest
FROM copies
UNION ALL SELECT partition_id, msg_offset, 0, true, NULL, NULL, NULL
FROM raw WHERE {sql.string("author")} IS NULL"""

CUSTOM_STAGE = f"""
WITH {RAW},
pieces AS (
    SELECT partition_id, msg_offset, generate_subscripts(parts, 1)::INT AS line_no,
           trim(unnest(parts), ' ' || chr(9) || chr(13)) AS text, link
    FROM (SELECT * EXCLUDE (text), string_split(text, chr(10)) AS parts FROM raw)
)
SELECT * FROM pieces WHERE text <> ''"""

CUSTOM_CODEC = f"""
WITH {VALIDATED_RECORDS}
SELECT {sql.select_string_fields("author", "link", "text")}, {sql.select_timestamp_fields("created_at", "injected_to_raw_at")}
FROM usable WHERE topic = 'raw'"""

DELIVERY_REPORT = f"""
SELECT topic, count(*) - count(transport_error) AS delivered,
       sum(if(transport_error IS NULL, {_VALUE_BYTES}, 0))::BIGINT AS delivered_bytes,
       count(transport_error) AS failed
FROM topic_records GROUP BY topic"""

CONSUMER_LAG = f"""
SELECT group_id, g.topic, g.partition_id, count(msg_offset) AS lag_records,
       sum({_VALUE_BYTES})::BIGINT AS lag_bytes, min(produced_at) AS oldest_unread_at,
       coalesce({sql.seconds("oldest_unread_at", "max(newest_at)")}, 0) AS lag_seconds
FROM group_offsets g
LEFT JOIN (SELECT *, max(produced_at) OVER (PARTITION BY topic) AS newest_at FROM topic_records) r
  ON r.topic = g.topic AND r.partition_id = g.partition_id AND msg_offset >= next_offset
GROUP BY group_id, g.topic, g.partition_id"""

RETENTION_RISK = f"""
WITH aged AS (
    SELECT *, {sql.seconds("produced_at", "max(produced_at) OVER (PARTITION BY topic)")} / 3600
           AS age
    FROM topic_records
)
SELECT group_id, topic, count(*) AS unread, count(*) FILTER (age > 168) AS expired,
       count(*) FILTER (age > 144 AND age <= 168) AS expiring, 168 - max(age) AS hours_left
FROM aged JOIN group_offsets USING (topic, partition_id)
WHERE msg_offset >= next_offset GROUP BY group_id, topic"""

PARTITION_BALANCE = f"""
SELECT *, total_bytes / nullif(avg(total_bytes) OVER (PARTITION BY topic), 0) AS load FROM (
    SELECT topic, partition_id, count(*) AS messages, sum({_VALUE_BYTES})::BIGINT AS total_bytes
    FROM topic_records WHERE transport_error IS NULL GROUP BY ALL
)"""

DEAD_LETTER_TREND = f"""
WITH {VALIDATED_RECORDS}
SELECT topic, produced_at::DATE AS day, reason, count(*) AS records, min(produced_at) AS first_at,
       count(*) / sum(count(*)) OVER (PARTITION BY topic, day) AS share
FROM routed GROUP BY topic, day, reason QUALIFY reason IS NOT NULL"""

COUNT_PROGRESS = f"""
WITH marks AS (
    SELECT topic,
           row_number() OVER (PARTITION BY topic ORDER BY produced_at, partition_id, msg_offset)
               AS messages,
           partition_id, msg_offset, produced_at AS reached_at
    FROM topic_records WHERE transport_error IS NULL
    QUALIFY messages % 100 = 0
)
SELECT *, {sql.seconds("lag(reached_at) OVER (PARTITION BY topic ORDER BY messages)", "reached_at")}
       AS elapsed_seconds
FROM marks"""

TOPIC_ONE_MINUTE_RATE = f"""
WITH received AS (
    SELECT topic, produced_at, {_VALUE_BYTES} AS size FROM topic_records WHERE transport_error IS NULL
),
minutes AS (SELECT DISTINCT topic, date_trunc('minute', produced_at) AS minute_start FROM received),
aged AS (
    SELECT topic, minute_start, size, {sql.seconds("produced_at", "minute_start")} + 60 AS age,
           if(age BETWEEN 0 AND 1800, exp(-age / 60) / 60, 0) AS weight
    FROM minutes JOIN received USING (topic)
)
SELECT topic, minute_start, count(*) AS total_messages, sum(size)::BIGINT AS total_bytes,
       sum(weight) AS messages_per_second, sum(weight * size) AS bytes_per_second
FROM aged WHERE age > 0 GROUP BY ALL"""

READER_START_OFFSETS = """
WITH partitions AS (
    SELECT topic, partition_id, coalesce(min(msg_offset), 0) AS first_offset,
        coalesce(max(msg_offset) + 1, 0) AS end_offset
    FROM (FROM topic_records UNION ALL BY NAME FROM group_offsets) GROUP BY ALL
)
SELECT group_id, topic, partition_id,
    CASE WHEN next_offset IS NOT NULL THEN 'committed'
        WHEN starts_with(group_id, 'multiplier') THEN 'earliest' ELSE 'latest' END AS start_rule,
    CASE start_rule WHEN 'committed' THEN next_offset WHEN 'earliest' THEN first_offset
        ELSE end_offset END AS start_offset,
    end_offset
FROM (SELECT DISTINCT group_id, topic FROM group_offsets)
JOIN partitions USING (topic) LEFT JOIN group_offsets USING (group_id, topic, partition_id)
"""
