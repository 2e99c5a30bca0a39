"""DuckDB reference queries for the ``learning`` plans that can be expressed in SQL."""

from postsieve.plans import shared_sql as sql

_EXAMPLES_CTES = f"""{sql.DICTIONARY},
judged AS (
    SELECT *, label <> 0 AS actual FROM labelled_posts WHERE text IS NOT NULL AND label IS NOT NULL
),
{sql.cleaned("judged")}, {sql.scoring_ctes()}"""

SCORED_EXAMPLES = f"""
WITH {_EXAMPLES_CTES} SELECT label_id, actual, score, {sql.TERMS} AS terms FROM scored"""

FIT_TFIDF = f"""
WITH {_EXAMPLES_CTES},
training AS (SELECT * FROM cleaned WHERE label_id % 5 <> 0)
SELECT term, count(DISTINCT label_id) AS doc_count,
       ln((1 + (SELECT count(*) FROM training)) / (1 + doc_count)) + 1 AS idf
FROM (SELECT label_id, unnest({sql.TERMS}) AS term FROM training) GROUP BY term"""

EVALUATE_MODEL = f"""
WITH {_EXAMPLES_CTES},
areas AS (
    SELECT h.type AS area_type, avg((sign(round(h.score, 6) - round(o.score, 6)) + 1) / 2) AS area
    FROM scored h JOIN scored o ON h.type IS NOT DISTINCT FROM o.type AND h.actual AND NOT o.actual
    GROUP BY h.type
)
SELECT type, count(*) FILTER (actual AND flagged) AS tp, count(*) FILTER (flagged > actual) AS fp,
       count(*) FILTER (actual > flagged) AS fn, count(*) FILTER (NOT (actual OR flagged)) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, max(area) AS auc
FROM scored LEFT JOIN areas ON type IS NOT DISTINCT FROM area_type GROUP BY type"""

THRESHOLD_CURVE = f"""
WITH {_EXAMPLES_CTES}
SELECT DISTINCT level, count(*) OVER above AS flagged, count(*) FILTER (actual) OVER above AS tp,
       tp / flagged AS precision, tp / nullif(count(*) FILTER (actual) OVER (), 0) AS recall,
       (flagged - tp) / nullif(count(*) FILTER (NOT actual) OVER (), 0) AS false_alarm_rate
FROM (SELECT actual, round(score * 100)::BIGINT AS level FROM scored)
WINDOW above AS (ORDER BY level DESC)"""
