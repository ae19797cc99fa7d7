"""Tests for temperature-based source mixing."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, collect_and_check_passthrough
from tests.support import collect_row_counts, get_physical_plan
from waybill.llm.mixing import fit_mixture, mix_sources

SCHEMA = "doc_id long, text string, source string"
TOKENS = np.array([10.0, 90.0, 900.0])
ONE_EACH = np.ones(3)


def test_exponent_achieves_target_entropy():
    weights = fit_mixture(TOKENS, ONE_EACH, 1000, 0.8, max_epochs=100).weight(TOKENS)
    assert weights.sum() == pytest.approx(1) and -weights @ np.log(
        weights
    ) == pytest.approx(0.8 * np.log(3))


def test_exponent_is_bounded_by_max_epochs():
    weights = fit_mixture(TOKENS, ONE_EACH, 1000, 0.8, max_epochs=3).weight(TOKENS)
    assert (1000 * weights / TOKENS).max() == pytest.approx(3)


def test_keeps_natural_distribution_when_target_entropy_is_already_met():
    assert fit_mixture(TOKENS, ONE_EACH, 1000, 0.1, max_epochs=3).exponent == 1


def test_grouping_equal_size_sources_does_not_change_exponent():
    grouped = fit_mixture(TOKENS, np.array([2.0, 1.0, 1.0]), 1000, 0.8, 100)
    assert grouped.exponent == pytest.approx(
        fit_mixture(np.append(TOKENS, 10), np.ones(4), 1000, 0.8, 100).exponent
    )


def test_sources_fill_token_budgets_epoch_by_epoch(spark):
    sources = ["web"] * 1500 + ["books"] * 200 + [None] * 40
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "no id", "books"),
        (5000, None, "web"),
        (5001, "", "blank"),
        (5002, "long " * 20_000, "web"),
    ]
    docs = create_documents_df(spark, rows + rows[-60:], SCHEMA)
    mixed_df = mix_sources(docs, budget_share=1.0, target_entropy=0.9, max_epochs=3.5)
    actual = collect_and_check_passthrough(mixed_df)

    budgets = {row["source"]: row["source_budget"] for row in actual}
    token_totals = {
        source: sum(len((row[1] or "").split()) for row in rows if row[2] == source)
        for source in budgets
    }
    assert set(budgets) == {"web", "books", None}
    assert sum(budgets.values()) == pytest.approx(sum(token_totals.values()), abs=3)
    assert (
        budgets[None] == pytest.approx(3.5 * token_totals[None], abs=1)
        and budgets["web"] < token_totals["web"]
    )
    for source, budget in budgets.items():
        source_rows = sorted(
            (row for row in actual if row["source"] == source),
            key=lambda row: row["token_offset"],
        )
        source_rows = [row for row in source_rows if row["mix_tokens"]]
        end_offsets = list(accumulate(row["mix_tokens"] for row in source_rows))
        assert [row["token_offset"] for row in source_rows] == [0, *end_offsets[:-1]]
        assert source_rows[-1]["token_offset"] < budget <= end_offsets[-1]
        assert all(
            row["epoch"] == row["token_offset"] // token_totals[source]
            for row in source_rows
        )
        assert (
            max(Counter((row["doc_id"], row["epoch"]) for row in source_rows).values())
            == 1
        )

    samples = collect_row_counts(mixed_df, "doc_id", "token_offset")
    assert (
        collect_row_counts(
            mix_sources(docs.repartition(7), 1.0, 0.9, 3.5), "doc_id", "token_offset"
        )
        == samples
    )
    assert (
        collect_row_counts(
            mix_sources(docs, 1.0, 0.9, 3.5, seed=1), "doc_id", "token_offset"
        )
        != samples
    )


def test_uses_token_count_column_and_shuffles_text_once(spark, sql_settings):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = create_documents_df(
        spark,
        [(1, "a", "web", 30), (2, "b", "books", 10), (3, "c", "lost", None)],
        f"{SCHEMA}, n int",
    )
    mixed_df = mix_sources(docs, budget_share=1.5, target_entropy=1.0, token_column="n")
    assert collect_row_counts(mixed_df, "doc_id", "token_offset") == Counter(
        [(1, 0), (2, 0), (2, 10), (2, 20)]
    )
    assert get_physical_plan(mixed_df).count("Exchange hashpartitioning") == 2


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError):
        mix_sources(
            create_documents_df(spark, [], SCHEMA), budget_share=5, max_epochs=4
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            mix_sources(create_documents_df(spark, [], SCHEMA))
        )
        == []
    )
