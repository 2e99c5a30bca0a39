"""Tests for the pipeline stages, from raw documents to the mixed corpus. The credential is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postsieve.operators.frames import create_local_df
from postsieve.scratch import CHECKPOINT_DIR
from tests.llm.corpora import FOREIGN_TEXTS, EDGE_CASE_ROWS, sort_rows, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(500, 20)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 80, ("aa", "bb")[doc_id % 2]) for doc_id in range(20)
}
DIRTY_DOCS = {
    30: "12345 !!!",
    32: CLEAN_DOCS[2].upper(),
    34: f"{generate_text(34, 40)} {QUESTION}",
    36: f"{generate_text(36, 500)} {QUESTION}",
    38: f"{generate_text(38, 80)} token=madeupvalue",
}


def write_tables(spark, data_dir, rows) -> str:
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_local_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The dirty documents form a small, heavily weighted source, so all that pass filtering are sampled.
    rows = [
        (doc_id, text, ("aa", "bb")[doc_id % 2], "ab"[doc_id in CLEAN_DOCS], len(text))
        for doc_id, text in {**CLEAN_DOCS, **DIRTY_DOCS}.items()
    ]
    mixed_rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows)
    ).collect()
    cleaned_texts = {
        36: f"{generate_text(36, 500)} ",
        38: f"{generate_text(38, 80)} [REDACTED]",
    }
    assert {
        row.doc_id for row in mixed_rows
    } & DIRTY_DOCS.keys() == cleaned_texts.keys()
    assert all(
        row.text == {**CLEAN_DOCS, **cleaned_texts}[row.doc_id] for row in mixed_rows
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert sorted(row.mix_position for row in mixed_rows) == list(
        range(len(mixed_rows))
    )


def test_drops_unknown_languages_and_imputes_only_confident_predictions(spark):
    labelled = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    bilingual_text = f"{generate_text(1, 200, 'aa')} {generate_text(2, 70, 'bb')}"
    unlabelled = enumerate(
        [
            *(generate_text(n, 80) for n in range(500, 520)),
            bilingual_text,
            *FOREIGN_TEXTS,
        ],
        100,
    )
    rows = [
        (*row, "s", 0) for row in [*labelled, *((*row, None) for row in unlabelled)]
    ]
    identified_df = corpus_pipeline.keep_identified(
        spark, create_local_df(spark, rows, DOCUMENT_SCHEMA), ""
    )
    *monolingual, bilingual = (
        identified_df.filter("doc_id >= 100").orderBy("doc_id").collect()
    )
    assert (len(monolingual), bilingual.text, bilingual.lang) == (
        20,
        bilingual_text,
        None,
    )
    assert [row.lang for row in monolingual].count("aa") >= 15 and "bb" not in {
        row.lang for row in monolingual
    }


def test_run_retains_only_final_checkpoint(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR, str(tmp_path / "shared"))
    rows = [(doc_id, text, "aa", "s", 0) for doc_id, text in CLEAN_DOCS.items()]
    assert (
        corpus_pipeline.run(session, write_tables(session, tmp_path, rows)).count() > 0
    )
    assert len(list(tmp_path.glob("shared/postsieve/stash-*"))) == 1


NON_BLANK_ROWS = [row for row in EDGE_CASE_ROWS if (row[1] or "").split()]
RETAINED_EDGE_CASE_ROWS = {
    "language_id": NON_BLANK_ROWS,
    "simhash_near_dedup": [(900, None), *set(NON_BLANK_ROWS)],
    "benchmark_decontamination": EDGE_CASE_ROWS,
    "secret_scan": EDGE_CASE_ROWS,
    "source_mixing": NON_BLANK_ROWS,
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    data_dir = write_tables(
        spark, tmp_path, [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    )
    conflicting_columns = (
        "score",
        "fingerprint",
        "contaminated",
        "secrets",
        "size",
        "epoch",
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumns({column: F.lit("mine") for column in conflicting_columns})
    result_df = stage(spark, docs, data_dir)
    assert result_df.dtypes[:5] == docs.dtypes[:5]
    expected = [(*row, None, None, None) for row in RETAINED_EDGE_CASE_ROWS[name]]
    assert sort_rows(row[:5] for row in result_df.collect()) == sort_rows(expected)
    assert stage(spark, docs.limit(0), data_dir).collect() == []
