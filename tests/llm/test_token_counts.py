"""Test chunked token counting on Spark against the tokenizer library run on full texts."""

import base64
import os
import random

import pytest

from matwarden.llm.token_counts import count_tokens, token_offsets
from matwarden.llm.vocabulary import TokenizerFile
from tests.llm.made_up_texts import (
    EDGE_CASE_FRAGMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


def expected_token_counts(rows, encode):
    return [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]


def test_edge_case_rows(spark, tokenizer, encode):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    assert_same_rows(
        collect_rows(count_tokens(docs, tokenizer)),
        expected_token_counts(make_edge_case_documents(), encode),
    )


@pytest.mark.parametrize(("chunk_bytes", "block_chunks"), [(1, 16), (7, 3), (64, 2)])
def test_counts_are_independent_of_chunk_and_block_size(
    spark, tokenizer, encode, chunk_bytes, block_chunks
):
    rng = random.Random(chunk_bytes)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(80)))
        for _ in range(15)
    ]
    rows = list(
        enumerate(
            [None, "語" * 100, "a" * 201, *("b" * n for n in range(60, 66)), *texts]
        )
    )
    result = count_tokens(
        documents(spark, rows),
        tokenizer,
        chunk_bytes=chunk_bytes,
        block_chunks=block_chunks,
    )
    assert_same_rows(collect_rows(result), expected_token_counts(rows, encode))


def test_whitespace_free_text_counts_are_exact_even_if_speculation_fails(
    spark, tokenizer, encode
):
    rng = random.Random(3)
    # Synthetic base64 data and edge-case characters.
    blob = base64.b64encode(rng.randbytes(6000)).decode()
    edge_case_text = "".join("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=2000)).split())
    rows = list(
        enumerate(
            [
                blob,
                edge_case_text,
                "a" * 5001,
                "語" * 2000,
                f"{blob} b {'=' * 3000}{blob}",
            ]
        )
    )
    result = count_tokens(
        documents(spark, rows), tokenizer, chunk_bytes=701, block_chunks=3
    )
    assert_same_rows(collect_rows(result), expected_token_counts(rows, encode))


def test_offsets_track_prefix_token_counts(spark, tokenizer, encode):
    text = generate_text(random.Random(0), 1000)
    docs = documents(spark, [(1, text)])
    offsets = token_offsets(docs, tokenizer, chunk_bytes=500, block_chunks=3)
    rows = sorted(collect_rows(offsets, "end_byte", "tokens"))
    assert [end for end, _ in rows] == [*range(499, len(text) + 1, 500), len(text)]
    assert all(
        len(encode(text[: end - 30])) <= n <= len(encode(text[:end])) for end, n in rows
    )


def test_invalid_utf8_counts_as_replacement_character(spark, tokenizer, encode):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_rows(count_tokens(docs, tokenizer)) == expected_token_counts(
        [(1, "a\ufffdb")], encode
    )


def test_empty_input(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    byte_tokenizer = TokenizerFile.read(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    with pytest.raises(ValueError, match="word-end BPE"):
        count_tokens(documents(spark, []), byte_tokenizer)
