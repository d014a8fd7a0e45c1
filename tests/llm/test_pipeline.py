import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyard.llm.queries import load_documents
from tallyard.operators.frames import create_small_df
from tallyard.sources.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def results(spark, small_source) -> dict[str, list]:
    """Collect each stage's output for the source documents plus synthetic rows with negative or null IDs."""
    source_df = load_documents(spark, small_source)
    words = sorted(
        source_df.filter("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text.split()
    )
    text = " ".join(dict.fromkeys(words))
    synthetic_rows = [
        (-9, text),
        (-9, text),
        (-8, text.replace(" ", "", 1)),
        (-7, f"{text} the end"),
    ]
    synthetic_rows += [(-6, "1234"), (-5, None), (None, " ".join(words[::-1]))]
    docs_df = source_df.unionByName(
        create_small_df(
            spark, [(*row, None, None, None) for row in synthetic_rows], SCHEMA
        )
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            ("rejected", "score", "domain", "epoch", "document", "a.b"), F.lit("extra")
        )
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_source), name)
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_each_filter_removes_expected_synthetic_rows(results):
    def get_synthetic_ids(stage: str) -> list[int]:
        return sorted(row.doc_id or 0 for row in results[stage] if row.source is None)

    assert get_synthetic_ids("language_id") == [-9, -9, -8, -7, 0]
    assert get_synthetic_ids("exact_dedup") == [-9, -7, 0]
    assert get_synthetic_ids("near_dedup") == [-9, 0]
    assert len(results["language_id"]) >= 0.97 * len(results["input"])


def test_stages_filter_rows_without_modifying_them(results):
    stage_outputs = list(results.values())[:-1]
    for before, after in zip(stage_outputs, stage_outputs[1:]):
        assert (
            set(after) < set(before)
            and after[0].asDict().keys() == before[0].asDict().keys()
        )


def test_tokenizes_all_mixed_documents_losslessly(results):
    assert len(results["tokenize"]) == len(results["mixing"])
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0
        for row in results["tokenize"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
