"""Test the operators with their production settings on sample tables."""

import zlib

import numpy as np
import pytest

from matwarden.llm import __main__ as command_line
from matwarden.llm import queries
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import assert_matches_spec, assert_same_rows, query, collect_rows


@pytest.mark.parametrize("name", ["exact_copies", "url_verdicts"])
@pytest.mark.side_by_side
def test_matches_sql_spec(spark, corpus, name):
    assert_matches_spec(getattr(queries, name)(spark, corpus), corpus, name)


@pytest.mark.side_by_side
def test_license_findings(spark, corpus):
    result = queries.license_findings(spark, corpus)
    assert_matches_spec(result.drop("labels", "score"), corpus, "license_mentions")
    findings = set(collect_rows(result, "base_labels", "labels", "score"))
    assert {("", "", 0.0), ("cc-by", "cc-by,cc-by-nc", 1.0)} <= findings


@pytest.mark.side_by_side
def test_token_counts(spark, corpus, encode):
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text in query(corpus, "SELECT doc_id, text FROM documents")
        for n_tokens in [len(encode(text))]
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, corpus)), expected)


@pytest.mark.side_by_side
def test_packed_sequences(spark, corpus, encode):
    expected = [
        (doc_id, start // 4096, start, len(piece), zlib.crc32(np.array(piece, "<u4")))
        for doc_id, text in query(corpus, "SELECT doc_id, text FROM documents")
        for ids in [[*encode(text), 1]]
        for start in range(0, len(ids), 4096)
        for piece in [ids[start : start + 4096]]
    ]
    packed = queries.packed_sequences(spark, corpus)
    assert_same_rows([row[:5] for row in collect_rows(packed)], expected)
    assert (
        validate_and_count_sequences(packed, 4096)
        <= 1.01 * sum(row[3] for row in expected) / 4096
    )


@pytest.mark.side_by_side
def test_page_language_matches_url_path(spark, corpus):
    expected = dict(query(corpus, "SELECT page_id, split_part(url, '/', 4) FROM pages"))
    actual = collect_rows(queries.text_languages(spark, corpus), "page_id", "language")
    assert len(actual) == len(expected) + len(
        query(corpus, "SELECT doc_id FROM documents")
    )
    assert sum(
        expected.get(page_id) == language for page_id, language in actual
    ) >= 0.95 * len(expected)


def test_cli_writes_query_result(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["exact_copies", corpus, str(tmp_path / "out")])
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "out")), corpus, "exact_copies"
    )
