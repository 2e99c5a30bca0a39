"""DuckDB reference queries for ``operations``, plus exact latencies for its quantile sketches."""

from postsieve.plans import shared_sql as sql
from postsieve.plans.shared_sql import STORED, seconds

_HOPS_CTES = f"""{STORED},
all_hops AS (
    SELECT *, (epoch_us(exit_at) - epoch_us(entry_at)) / 1000 AS ms FROM (
        SELECT *, unnest(['preprocess', 'classify', 'store', 'total']) AS hop,
               unnest([injected_to_raw_at, injected_to_preprocessed_at, injected_to_result_at,
                       injected_to_raw_at]) AS entry_at,
               unnest([injected_to_preprocessed_at, injected_to_result_at, injected_to_db_at,
                       injected_to_db_at]) AS exit_at
        FROM annotated
    ) WHERE ms IS NOT NULL
),
hops AS (SELECT * FROM all_hops WHERE hop <> 'total')"""

STAGE_LATENCY = f"""
WITH {_HOPS_CTES}
SELECT run, hop, count(*) AS posts, avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.75) AS p75_ms, quantile_cont(ms, 0.95) AS p95_ms,
       quantile_cont(ms, 0.99) AS p99_ms, quantile_cont(ms, 0.999) AS p999_ms
FROM all_hops GROUP BY run, hop"""

SORTED_DAILY_LATENCIES = f"""
WITH {_HOPS_CTES}
SELECT injected_to_db_at::DATE AS day, hop, list(ms ORDER BY ms) AS latencies
FROM all_hops GROUP BY day, hop"""

RUN_THROUGHPUT = f"""
WITH {STORED}
SELECT run, count(*) AS posts, min(injected_to_raw_at) AS started_at,
       max(injected_to_db_at) AS finished_at,
       if(finished_at > started_at, posts / {seconds("started_at", "finished_at")}, NULL)
           AS posts_per_second,
       max(in_second) AS peak_per_second,
       {seconds("max(injected_to_raw_at)", "finished_at")} AS drain_seconds
FROM (
    SELECT *, count(*) OVER (PARTITION BY run, date_trunc('second', injected_to_db_at)) AS in_second
    FROM annotated WHERE run IS NOT NULL AND injected_to_raw_at IS NOT NULL
) GROUP BY run"""

STAGE_BACKLOG = f"""
WITH {_HOPS_CTES}
SELECT hop, date_trunc('minute', moment) AS minute_start, count(*) FILTER (step = 1) AS entered,
       count(*) FILTER (step = -1) AS exited,
       sum(sum(step)) OVER (PARTITION BY hop ORDER BY minute_start)::BIGINT AS waiting
FROM (
    SELECT hop, unnest([entry_at, exit_at]) AS moment, unnest([1, -1]) AS step
    FROM hops WHERE ms >= 0
) GROUP BY hop, minute_start"""

STAGE_STALLS = f"""
WITH {_HOPS_CTES},
held AS (
    SELECT *, entry_at > max(exit_at) OVER (
        PARTITION BY hop ORDER BY entry_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM hops WHERE ms > 60000
)
SELECT hop, min(entry_at) AS stall_start, max(exit_at) AS stall_end, count(*) AS posts,
       max(ms) / 1000 AS longest_wait_seconds
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hop ORDER BY entry_at) AS stall FROM held
) GROUP BY hop, stall"""

LATENCY_BY_TEXT_LENGTH = f"""
WITH {_HOPS_CTES}
SELECT hop, if(text = '', 0, 2 ** floor(log2(length(text) + 0.5)))::BIGINT AS length_class,
       count(*) AS posts, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms
FROM hops WHERE text IS NOT NULL GROUP BY hop, length_class"""

INGEST_FRESHNESS = f"""
WITH {STORED}
SELECT type, injected_to_raw_at::DATE AS day, count(*) AS posts,
       count(*) FILTER (delay > 3600) AS late_posts, count(*) FILTER (delay < 0) AS future_posts,
       quantile_cont(delay, 0.5) AS p50_seconds, quantile_cont(delay, 0.95) AS p95_seconds
FROM (SELECT *, {seconds("created_at", "injected_to_raw_at")} AS delay FROM live)
WHERE delay IS NOT NULL GROUP BY type, day"""

AUDIT_STORED_POSTS = f"""
WITH {STORED}
SELECT injected_to_db_at::DATE AS day, count(*) AS posts,
       count(*) FILTER (text IS NULL OR preprocessed_text IS NULL) AS missing_text,
       count(*) FILTER (list_count([{", ".join(sql.TABLE_TIMES)}]) < 4) AS missing_time,
       count(*) FILTER (injected_to_preprocessed_at < injected_to_raw_at
                        OR injected_to_result_at < injected_to_preprocessed_at
                        OR injected_to_db_at < injected_to_result_at) AS out_of_order,
       count(*) - count(verdict) AS no_verdict,
       count(*) - count(*) FILTER (
           social_media = 'twitter' AND type = 'twitter-tweet'
           OR social_media = 'reddit' AND type IN ('reddit-submission', 'reddit-comment')
       ) AS bad_type,
       count(*) - count(DISTINCT annotated) AS surplus_copies
FROM annotated GROUP BY day"""

EXTRAS_KEY_PROFILE = f"""
WITH {STORED}
SELECT e.key AS extras_key,
       CASE coalesce(json_type(e.value), 'NULL')
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS posts, posts / (SELECT count(*) FROM stored_posts) AS share,
       min(injected_to_db_at) AS first_seen, max(injected_to_db_at) AS last_seen
FROM (SELECT injected_to_db_at, unnest(map_entries({sql.fields("parsed")})) AS e FROM annotated)
GROUP BY 1, 2"""

REPLAY_CONSISTENCY = f"""
WITH {STORED},
copied AS (
    SELECT run, link, count(*) AS made, bool_or(flagged) AS flagged FROM annotated
    WHERE run IS NOT NULL AND link IS NOT NULL GROUP BY run, link
),
originals AS (SELECT link, bool_or(flagged) AS was_flagged FROM live GROUP BY link)
SELECT run, sum(made)::BIGINT AS copies, count(*) AS links, max(made) AS max_copies,
       count(*) - count(was_flagged) AS without_original,
       count(*) FILTER (flagged > was_flagged) AS newly_flagged,
       count(*) FILTER (flagged < was_flagged) AS no_longer_flagged
FROM copied LEFT JOIN originals USING (link) GROUP BY run"""
