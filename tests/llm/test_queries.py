"""Tests for the LLM queries and the corpus pipeline on the sample datasets."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import create_documents_df, collect_and_check_passthrough
from tests.support import PlantedFailure, collect_row_counts, create_df, collect_rows
from waybill.llm import queries, sql
from waybill.sources.scratch import stage

TABLES = ("documents", "labels", "embeddings")

REFERENCE_SQL = {
    queries.line_dedup: sql.LINE_DEDUP,
    queries.suffix_array_dedup: sql.SUFFIX_ARRAY_DEDUP,
    queries.top_k_search: sql.TOP_K_SEARCH,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.jaccard_join: sql.NEAR_DUPLICATE_COMPONENTS,
}


def run_sql(data_dir, statement, **result_dfs):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, result_df in result_dfs.items():
            connection.register(name, result_df.toArrow())
        return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, sample_data, query):
    data_dir = sample_data("sf0.001")
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    sort_keys = [(name, "ascending") for name in expected.column_names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_language_id_is_accurate_and_calibrated_on_held_out_documents(
    spark, sample_data
):
    data_dir = sample_data("sf0.01")
    statement = """
        SELECT count(*) AS documents, avg((lang = lang_pred)::INT) AS accuracy, avg(score) AS confidence
        FROM result JOIN documents USING (doc_id) WHERE held_out"""
    [metrics] = run_sql(
        data_dir, statement, result=queries.language_id(spark, data_dir)
    ).to_pylist()
    assert 150 < metrics["documents"] < 250 and metrics["accuracy"] > 0.97
    assert metrics["confidence"] == pytest.approx(metrics["accuracy"], abs=0.04)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_data
):
    data_dir = sample_data("sf0.1")
    statement = """
        SELECT avg(predicted) FILTER (toxic = 1) AS caught, avg(predicted) FILTER (toxic = 0) AS wronged
        FROM result JOIN labels USING (doc_id) WHERE held_out"""
    [metrics] = run_sql(
        data_dir, statement, result=queries.toxicity(spark, data_dir)
    ).to_pylist()
    assert metrics["caught"] > 0.9 and metrics["wronged"] < 0.01


def test_each_pipeline_stage_transforms_the_corpus(spark, tmp_path):
    # The documents, including the insult, are synthetic test data.
    def make_text(topic):
        return " ".join(
            f"{topic}{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
        )

    footer = "\nsubscribe to our newsletter"
    rows = [
        (doc_id, make_text(f"t{doc_id}") + footer, "web" if doc_id < 70 else None)
        for doc_id in range(80)
    ]
    rows += [
        (doc_id, f"you blockhead {make_text(f't{doc_id}')}", "web")
        for doc_id in range(100, 110)
    ]
    rows += [
        (200, make_text("t5") + " again", "web"),
        (201, None, "web"),
        (202, "", "web"),
        rows[75],
    ]
    docs_df = create_documents_df(
        spark,
        [(*row, None, row[1] and len(row[1]) or 0) for row in rows],
        "doc_id long, text string, source string, lang string, n_chars long",
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in [*range(64), *range(100, 108)]]
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    columns, stage_outputs = docs_df.columns, {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == columns
        stage_outputs[name] = collect_and_check_passthrough(docs_df)
    assert {row["doc_id"] for row in stage_outputs["toxicity"]} == {
        *range(80),
        200,
        201,
        202,
    }
    assert [
        row["doc_id"]
        for row in stage_outputs["line_dedup"]
        if footer in (row["text"] or "")
    ] == [0]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in stage_outputs["line_dedup"]
        if row["text"]
    )
    assert sorted(row["doc_id"] for row in stage_outputs["jaccard_join"]) == [
        *range(80),
        201,
        202,
    ]
    source_counts = Counter(row["source"] for row in stage_outputs["source_mix"])
    assert source_counts["web"] < 60 and source_counts[None] > 20

    tokens_df = corpus_pipeline.encode(spark, docs_df, str(tmp_path))
    assert Counter(collect_rows(tokens_df, "doc_id", "is_lossless")) == Counter(
        (r["doc_id"], True) for r in stage_outputs["source_mix"]
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, sample_data, tmp_path, monkeypatch, capsys
):
    def failing_stage(*_):
        raise PlantedFailure

    data_dir = sample_data("sf0.001")
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    expected = collect_row_counts(
        corpus_pipeline.run(spark, data_dir), "doc_id", "n_tokens"
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3] + failing_stages[3:])
    with pytest.raises(PlantedFailure):
        corpus_pipeline.main([data_dir, str(tmp_path)])
    partial_file = tmp_path / "source_mix" / "0" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("made up for the test: half a file of a stopped write")

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + stages[3:])
    corpus_pipeline.main([data_dir, str(tmp_path)])
    tokens_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert expected and collect_row_counts(tokens_df, "doc_id", "n_tokens") == expected
    assert partial_file.exists()


def test_pipeline_runs_on_empty_tables(spark, sample_data, tmp_path):
    for name in TABLES:
        schema = pq.read_table(f"{sample_data('sf0.001')}/{name}.parquet").schema
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
