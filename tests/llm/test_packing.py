"""Test encoding against the tokenizer library, bounds against brute force, and round trips."""

import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from matwarden.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from matwarden.llm.packing import assemble_sequences, pack_pieces
from matwarden.llm.pieces import ID_TYPE, split_into_pieces
from matwarden.llm.vocabulary import TokenizerFile
from matwarden.llm.word_encoder import WordEncoder
from tests.llm.made_up_texts import (
    EDGE_CASE_FRAGMENTS,
    documents,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    options = [(*loads, lengths[0])] + [
        (*loads[:index], load + lengths[0], *loads[index + 1 :])
        for index, load in enumerate(loads)
        if load + lengths[0] <= capacity
    ]
    return min(optimal_bin_count(lengths[1:], capacity, option) for option in options)


def validate_and_count_sequences(packed, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed, "sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == starts and end <= capacity
    return len(sequences)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.integers(1, 30), st.lists(st.integers(0, 29), min_size=1, max_size=7))
def test_lower_bound_never_exceeds_optimum(capacity, raw_lengths):
    lengths = np.array(raw_lengths) % capacity + 1
    bins, _ = best_fit_decreasing(lengths, capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    optimum = optimal_bin_count(lengths.tolist(), capacity)
    assert (
        lengths.sum() / capacity
        <= bin_count_lower_bound(lengths, capacity)
        <= optimum
        <= bins.max() + 1
    )


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([75, 30] * 9, 12)],
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bins):
    assert (
        bin_count_lower_bound(np.array(lengths), 100) == bins > sum(lengths) / 100 + 0.5
    )


def test_best_fit_selects_fullest_bin_with_room():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1], [9, 5, 0, 0])


def test_encoding_is_consistent_before_and_after_word_cache_fills(tokenizer, encode):
    rng = random.Random(0)
    encoder = WordEncoder(tokenizer, max_words=1500)
    for size in (0, 200, 200, 200, 200):
        texts = [
            "",
            *(
                "".join(rng.choices([*EDGE_CASE_FRAGMENTS, " "], k=30))
                for _ in range(size)
            ),
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        assert [part.tolist() for part in parts] == [encode(text) for text in texts]


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    tokenizer_file = TokenizerFile.read(spark, f"{os.environ['TOKENIZER_DIR']}/{name}")
    capacity = 512
    rows = [
        *make_edge_case_documents(),
        *((n_words, "a " * n_words) for n_words in (510, 511, 512, 1023)),
    ]
    expected = [
        (doc_id, start // capacity, ids[start : start + capacity])
        for doc_id, text in rows
        for ids in [
            [*tokenizer_file.load().encode(text or "", add_special_tokens=False).ids, 1]
        ]
        for start in range(0, len(ids), capacity)
    ]
    pieces = split_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file,
        capacity,
        end_id=1,
    )
    packed = pack_pieces(pieces, capacity)
    validate_and_count_sequences(packed, capacity)
    actual = []
    for ids, boundaries in collect_rows(
        assemble_sequences(packed), "ids", "boundaries"
    ):
        parts = np.split(
            np.frombuffer(ids, ID_TYPE), [b["offset"] for b in boundaries[1:]]
        )
        actual += [
            (b["doc_id"], b["piece"], part.tolist())
            for b, part in zip(boundaries, parts)
        ]
    assert_same_rows(actual, expected)


@pytest.mark.side_by_side
def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(0)
    rows = [(rng.randrange(20, 70), "extra", "extra") for _ in range(3000)]
    pieces = table(spark, rows, length="int64", row="string", offset="string")
    baseline, repacked = (
        pack_pieces(pieces, 100, 60, exchanges) for exchanges in (0, 3)
    )
    assert repacked.columns == ["length", "row", "sequence_id", "offset", "gap"]
    assert_same_rows(collect_rows(repacked, "length", "row"), [row[:2] for row in rows])
    assert validate_and_count_sequences(repacked, 100) < validate_and_count_sequences(
        baseline, 100
    )


@pytest.mark.side_by_side
def test_optimally_packed_partition_reports_zero_gap(spark):
    packed = pack_pieces(spark.range(100).selectExpr("34 AS length"), 100)
    assert validate_and_count_sequences(packed, 100) == 50 and set(
        collect_rows(packed, "gap")
    ) == {(0,)}


@pytest.mark.side_by_side
@pytest.mark.parametrize("length", ["101", "0", "NULL"])
def test_invalid_piece_length_fails_job(spark, length):
    with pytest.raises(SparkRuntimeException, match="from 1 to 100"):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"), 100)


@pytest.mark.side_by_side
def test_empty_input(spark, tokenizer):
    assert pack_pieces(
        split_into_pieces(documents(spark, []), tokenizer, 8, 1), 8
    ).isEmpty()
