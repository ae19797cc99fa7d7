"""Tests for line-level deduplication."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    collect_and_check_passthrough,
    generate_messy_corpus,
)
from tests.support import collect_row_counts, get_physical_plan
from waybill.llm.line_dedup import drop_repeated_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 10:
                doc_ids_by_line[normalize(line)].add(doc_id)
    first_doc_by_line = {
        line: min(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None
            or first_doc_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("min_documents", [2, 4])
def test_matches_brute_force(spark, min_documents):
    rows = generate_messy_corpus()
    actual = collect_and_check_passthrough(
        drop_repeated_lines(create_documents_df(spark, rows), min_documents)
    )
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == Counter(brute_force_line_dedup(rows, min_documents))


def test_deduplicates_known_examples_without_python_udfs(spark):
    rows = [
        (1, "ten chars!\nten chars!\nnine char\nÉlan vitale"),
        (2, "\t TEN CHARS!\r\nnine char\nélan vitale\n"),
        (3, "Ten Chars!"),
        (3, "another text\nten chars!"),
    ]
    deduped_df = drop_repeated_lines(create_documents_df(spark, rows))
    expected = [
        (1, rows[0][1], 4, 0),
        (2, "nine char\nélan vitale\n", 4, 1),
        (3, "", 1, 1),
        (3, "another text", 2, 1),
    ]
    assert collect_row_counts(deduped_df, *RESULT_COLUMNS) == Counter(expected)
    assert "Python" not in get_physical_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            drop_repeated_lines(create_documents_df(spark, []))
        )
        == []
    )
