"""Test the built-in queries on the sample tables against SQL, Python references or held-out labels."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postsieve.llm import queries, queries_sql
from postsieve.llm.quality import judge_quality, train_quality_model
from tests.llm import plain
from tests.llm.corpora import sort_rows


@pytest.fixture(scope="module")
def docs(tables) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }


def run(query, spark, tables, docs) -> list[tuple]:
    """Run the query, assert one row per document, and return (row, document) pairs."""
    rows = query(spark, tables).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == sorted(docs)
    return [(row, docs[row.doc_id]) for row in rows]


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_results_match_reference_sql(spark, tables, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{tables}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper()))
        actual = getattr(queries, name)(spark, tables)
        assert actual.columns == expected.columns
        assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


def test_quality_verdicts(spark, tables, docs):
    for row, doc in run(queries.quality_verdicts, spark, tables, docs):
        assert row[1:6] == plain.quality_counts(doc["text"])
        assert row.kept == (not row.base_failed and row.quality_score >= 0.5)


def test_quality_scores_are_accurate_and_calibrated_on_held_out_labels(spark, tables):
    docs_df, labels_df = (
        queries.read_table(spark, tables, name) for name in ("documents", "labels")
    )
    held_out = queries.is_held_out("doc_id")
    model = train_quality_model(docs_df, labels_df.filter(~held_out))
    scored_df = judge_quality(docs_df, model).join(labels_df.filter(held_out), "doc_id")
    error = F.col("quality_score") - F.col("quality")
    error_rate, bias = scored_df.select(
        F.avg((F.abs(error) > 0.5).cast("int")), F.avg(error)
    ).first()
    assert error_rate < 0.05 and abs(bias) < 0.05


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, large_tables
):
    docs_df = queries.read_table(spark, large_tables, "documents")
    labels_df = queries.read_table(spark, large_tables, "labels")
    held_out = queries.is_held_out("doc_id")
    model = train_quality_model(docs_df, labels_df.filter(~held_out))
    held_out_df = docs_df.join(
        labels_df.filter(held_out).selectExpr("doc_id", "toxic AS label"), "doc_id"
    )
    flag_rates_df = (
        judge_quality(held_out_df, model)
        .groupBy("label")
        .agg(F.avg(F.col("toxic").cast("int")))
    )
    flag_rates = dict(flag_rates_df.collect())
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01


@pytest.mark.parametrize(
    "query, base",
    [
        (queries.document_secrets, plain.base_secrets),
        (queries.document_personal_data, plain.certain_personal_data),
    ],
)
def test_span_reports(spark, tables, docs, query, base):
    for row, doc in run(query, spark, tables, docs):
        expected = [f"{kind}:{start}:{end}" for kind, start, end in base(doc["text"])]
        counts = {name[2:]: row[name] for name in row.asDict() if name.startswith("n_")}
        assert Counter(counts) == Counter(span.split(":")[0] for span in expected)
        assert row.base_sha256 == plain.sha256(",".join(expected))
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert not row.spans or any(map(str.isdigit, doc["text"]))


def test_near_duplicate_groups(spark, small_tables):
    columns = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    fingerprints = list(map(plain.fingerprint, columns["text"]))
    ids = columns["doc_id"]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        (ids[root] for root in plain.components(fingerprints)),
    )
    actual = queries.near_duplicate_groups(spark, small_tables).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_language_accuracy_on_held_out_documents(spark, tables, docs):
    pairs = run(queries.document_languages, spark, tables, docs)
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert 200 < len(is_correct) < 300 and sum(is_correct) >= 0.97 * len(is_correct)


def test_source_mix_is_within_one_document_of_each_target(spark, tables):
    aggregations = F.max("target"), F.sum("taken"), F.max("size"), F.sum("size")
    sources = (
        queries.source_mix(spark, tables).groupBy("source").agg(*aggregations).collect()
    )
    assert sum(row[1] for row in sources) == pytest.approx(
        sum(row[4] for row in sources)
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size
        for _, target, sampled_size, max_doc_size, _ in sources
    )


def test_link_counts_match_similar_pairs_and_class_sizes(spark, tables, docs):
    members = [row for row, _ in run(queries.similar_text_links, spark, tables, docs)]
    class_sizes = Counter(row.class_id for row in members)
    link_counts = {class_id: count - 1 for class_id, count in class_sizes.items()}
    pairs = queries.similar_text_pairs(spark, tables).collect()
    for pair in pairs:
        link_counts[pair.doc_id] += class_sizes[pair.other_id]
        link_counts[pair.other_id] += class_sizes[pair.doc_id]
    assert pairs and max(class_sizes.values()) > 1
    assert [row.n_links for row in members] == [
        link_counts[row.class_id] for row in members
    ]
