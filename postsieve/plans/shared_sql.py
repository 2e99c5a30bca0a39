"""Shared SQL fragments for the DuckDB reference queries used to test the plans.

The fragments share no code with the plans. Most are CTEs for use in a ``WITH`` clause, and
all assume the time zone is UTC.
"""

SPACE = r"[\x09-\x0d\x1c-\x1f\x85\p{Z}]"
NON_SPACE = r"[^\x09-\x0d\x1c-\x1f\x85\p{Z}]"
URL = f"http{NON_SPACE}+"
HASHTAG = f"#{NON_SPACE}+"
MENTION = "@[a-zA-Z0-9_]+"

TABLE_TEXTS = ("author", "link", "social_media", "type", "text", "preprocessed_text")
TABLE_TIMES = (
    "created_at",
    "injected_to_raw_at",
    "injected_to_preprocessed_at",
    "injected_to_result_at",
)


def string(key: str, document: str = "message") -> str:
    """Build SQL to extract the JSON string at ``key``, or null if it is not a string."""
    return f"if(json_type({document}, '$.{key}') = 'VARCHAR', ({document} ->> '$.{key}'), NULL)"


def boolean(key: str, document: str = "message") -> str:
    """Build SQL to extract the JSON boolean at ``key``, or null if it is not a boolean."""
    value = f"({document} ->> '$.{key}') = 'true'"
    return f"if(json_type({document}, '$.{key}') = 'BOOLEAN', {value}, NULL)"


def timestamp(text: str) -> str:
    """Build SQL to parse ``text`` as a timestamp, or null if it is malformed."""
    pattern = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):\d{2}:\d{2}(\.\d{6})?"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS TIMESTAMP), NULL)"


def select_string_fields(*keys: str) -> str:
    """Build a select list that extracts string fields from ``message``."""
    return ", ".join(f"{string(key)} AS {key}" for key in keys)


def select_timestamp_fields(*keys: str) -> str:
    """Build a select list that extracts timestamp fields from ``message``."""
    return ", ".join(f"{timestamp(string(key))} AS {key}" for key in keys)


def fields(document: str, excluded_keys: tuple[str, ...] = ()) -> str:
    """Build SQL for a map of a JSON object's top-level fields; non-objects yield an empty map."""
    map_expr = f"if(json_type({document}) = 'OBJECT', {document}, '{{}}')::JSON::MAP(VARCHAR, JSON)"
    key_filter = f"lambda e: NOT list_contains({list(excluded_keys)}::VARCHAR[], e.key)"
    return f"map_from_entries(list_filter(map_entries({map_expr}), {key_filter}))"


def merge_to_canonical_json(*maps: str) -> str:
    """Build SQL to merge maps into compact JSON with sorted keys; later maps take precedence."""
    return f"json_normalize(to_json(map_concat(MAP {{}}, {', '.join(maps)})))::VARCHAR"


def strip_patterns(text: str, *patterns: str) -> str:
    """Build SQL to replace each match with a space, applying the patterns in order."""
    for pattern in patterns:
        text = f"regexp_replace({text}, '{pattern}', ' ', 'g')"
    return text


def tokens(text: str = "text") -> str:
    """Build SQL to tokenize ``text``, before abbreviation expansion and stop word removal."""
    return f"regexp_extract_all({strip_patterns(f'lower({text})', URL, HASHTAG, MENTION)}, '[a-z0-9]+')"


def seconds(start: str, end: str) -> str:
    """Build SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


TERMS = "regexp_extract_all(lower(preprocessed_text), '[a-z0-9]{2,}')"
HASHTAGS = f"list_distinct(regexp_extract_all({strip_patterns('lower(text)', URL)}, '{HASHTAG}'))"
MENTIONED = f"list_distinct(regexp_extract_all({strip_patterns('lower(text)', URL, HASHTAG)}, '@(\\w+)', 1))"
THREAD = "nullif(regexp_extract(permalink, '/comments/([^/]*)', 1), '')"

_TRIM = f"'^{SPACE}+|{SPACE}+$', '', 'g'"
DICTIONARY = f"""
dictionary AS (
    SELECT regexp_replace(split_part(line, ',', 1), {_TRIM}) AS token,
           regexp_replace(split_part(line, ',', 2), {_TRIM}) AS expansion,
           line_no
    FROM abbreviation_lines
    WHERE contains(line, ',')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY token)
)"""


def cleaned(source: str, cte_name: str = "cleaned", text: str = "text") -> str:
    """Build a CTE that adds ``preprocessed_text`` to ``source``. Requires ``DICTIONARY``."""
    return f"""
{cte_name} AS (
    WITH pieces AS (SELECT DISTINCT {text} AS whole, {tokens(text)} AS parts FROM {source}),
    words AS (
        SELECT whole, place, coalesce(expansion, token) AS word
        FROM (SELECT whole, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
              FROM pieces)
        LEFT JOIN dictionary USING (token)
    ),
    joined AS (
        SELECT whole, trim(string_agg(word, ' ' ORDER BY place), ' ') AS kept
        FROM words ANTI JOIN stop_words USING (word)
        GROUP BY whole
    )
    SELECT {source}.*, if({text} IS NULL, NULL, coalesce(kept, '')) AS preprocessed_text
    FROM {source} LEFT JOIN joined ON {text} = whole
)"""


def scoring_ctes(source: str = "cleaned") -> str:
    """Build CTEs ``features`` (TF-IDF per text and term) and ``scored`` (rows with verdicts)."""
    return f"""
features AS (
    SELECT preprocessed_text, term, weight, count(*) AS term_count,
           coalesce(term_count * idf / nullif(
               sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY preprocessed_text)), 0
           ), 0) AS tfidf
    FROM (
        SELECT preprocessed_text, unnest({TERMS}) AS term
        FROM (SELECT DISTINCT preprocessed_text FROM {source})
    ) JOIN model_terms USING (term)
    GROUP BY preprocessed_text, term, idf, weight
),
scored AS (
    SELECT *, score > 0 AS flagged FROM (
        SELECT {source}.*, coalesce(known, 0) AS known_terms, coalesce(margin, 0) + (
            SELECT coalesce(max(weight), 0) FROM model_terms WHERE term = '<intercept>'
        ) AS score
        FROM {source} LEFT JOIN (
            SELECT preprocessed_text, count(*) AS known, sum(tfidf * weight) AS margin
            FROM features GROUP BY ALL
        ) USING (preprocessed_text)
    )
)"""


# ``routed`` adds ``message`` and a rejection ``reason`` to every record; ``usable`` has valid ones.
# DuckDB accepts NaN, trailing commas and duplicate keys, so check for these explicitly.
VALIDATED_RECORDS = rf"""
payloads AS (
    SELECT *, try(decode(value)) AS payload, if(json_valid(payload), payload, NULL) AS lenient
    FROM topic_records
),
checked AS (
    SELECT *,
           if(regexp_matches(regexp_replace(lenient, '"([^"\\]|\\.)*"', '0', 'g'),
                             '(?i)nan|inf|,\s*[]}}]')
              OR (SELECT count(*) > count(DISTINCT (parent, key)) FROM json_tree(lenient)),
              NULL, lenient)::JSON AS message,
           CASE WHEN transport_error IS NOT NULL THEN 'transport'
                WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
                WHEN payload IS NULL THEN 'bad_utf8' END AS early_reason
    FROM payloads
),
routed AS (
    SELECT *,
           CASE WHEN early_reason IS NOT NULL THEN early_reason
                WHEN message IS NULL THEN 'bad_json'
                WHEN json_type(message) <> 'OBJECT' THEN 'not_object'
                WHEN topic = 'raw' AND {string("text")} IS NULL THEN 'no_text'
                WHEN topic = 'preprocessed' AND {string("preprocessed_text")} IS NULL THEN 'no_text'
                WHEN json_type(message, '$.extras') NOT IN ('OBJECT', 'NULL') THEN 'bad_extras'
           END AS reason
    FROM checked
),
usable AS (
    SELECT topic, partition_id, msg_offset, produced_at, message FROM routed WHERE reason IS NULL
)"""

RAW = f"""{VALIDATED_RECORDS},
raw AS (
    SELECT *, {select_string_fields("text", "type", "link", "social_media")} FROM usable WHERE topic = 'raw'
)"""
SCORED_RAW = f"{RAW}, {DICTIONARY}, {cleaned('raw')}, {scoring_ctes()}"
SCORED_PREPROCESSED = f"""{VALIDATED_RECORDS},
cleaned AS (SELECT *, {select_string_fields("preprocessed_text")} FROM usable WHERE topic = 'preprocessed'),
{scoring_ctes()}"""

MESSAGE_EXTRAS = fields("(message -> '$.extras')")
UNMAPPED_FIELDS = fields(
    "message", (*TABLE_TEXTS, *TABLE_TIMES, "extras", "injected_to_db_at")
)
NEW_VERDICT = "MAP {'is_hate_speech': to_json(flagged)}"

# ``annotated`` is the post table with metadata parsed from extras; ``live`` excludes load tests.
STORED = f"""
annotated AS (
    SELECT *, if(json_valid(extras), extras, NULL)::JSON AS parsed,
           {boolean("is_hate_speech", "parsed")} AS verdict,
           coalesce(verdict, false) AS flagged,
           json_type(parsed, '$.attempt') IS NOT NULL AS is_replay,
           {string("attempt", "parsed")} AS run,
           nullif(author, '[deleted]') AS known_author
    FROM stored_posts
),
live AS (SELECT * FROM annotated WHERE NOT is_replay)"""

TWEET_FILTER = "lang = 'id' AND is_retweet IS NOT TRUE AND tweet_date >= fetched_at - INTERVAL 60 SECONDS"
TWEET_POST = """
    rendered_content AS text, username AS author, url AS link,
    strftime(tweet_date, '%Y-%m-%d %H:%M:%S') AS created_at,
    'twitter' AS social_media, 'twitter-tweet' AS type, '{}' AS extras"""

# ``records`` come from successful pages; ``unread`` has the subreddit's records after the cursor.
FORUM = """
records AS (
    SELECT 'submission' AS kind, page_id, record_no::INT AS record_no, r.title, r.selftext,
           NULL::VARCHAR AS body, r.author, r.permalink, r.utc_datetime_str, r.created_utc,
           r.subreddit
    FROM (SELECT page_id, unnest(data) AS r, generate_subscripts(data, 1) AS record_no
          FROM submission_pages WHERE status < 400)
    WHERE r IS NOT NULL
    UNION ALL
    SELECT 'comment', page_id, record_no::INT, NULL, NULL, r.body, r.author, r.permalink,
           r.utc_datetime_str, r.created_utc, r.subreddit
    FROM (SELECT page_id, unnest(data) AS r, generate_subscripts(data, 1) AS record_no
          FROM comment_pages WHERE status < 400)
    WHERE r IS NOT NULL
),
unread AS (
    SELECT records.* FROM records LEFT JOIN fetch_cursors USING (kind)
    WHERE subreddit = 'indonesia' AND created_utc > coalesce(last_created_utc, 0)
)"""
FORUM_TEXT = (
    "if(kind = 'comment', body,"
    " '[' || coalesce(title, 'None') || '] ' || coalesce(selftext, 'None'))"
)
FORUM_POST = f"""
    {FORUM_TEXT} AS text, author,
    'https://reddit.com' || coalesce(permalink, if(kind = 'comment', 'None', '/')) AS link,
    utc_datetime_str AS created_at,
    'reddit' AS social_media, 'reddit-' || kind AS type, '{{}}' AS extras"""

FLAG_COUNTS = """
    count(*) AS posts, count(*) FILTER (flagged) AS flagged,
    avg(flagged::INT) AS flagged_rate"""
