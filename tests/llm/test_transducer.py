"""Test the compiled transducer against the tokenizer library, without Spark."""

import json
import random
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matwarden.llm.token_counts import StateMap
from matwarden.llm.transducer import CountingTransducer, State
from matwarden.llm.vocabulary import TokenizerFile
from tests.llm.made_up_texts import EDGE_CASE_FRAGMENTS

edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def transducer(tokenizer):
    return CountingTransducer(tokenizer)


def count_tokens_in_chunks(transducer, text, chunk_size):
    data = text.encode()
    state = State()
    token_count = 0
    for start in range(0, len(data), chunk_size):
        state, emitted = transducer.feed(
            State.parse(state.dump()), data[start : start + chunk_size]
        )
        assert emitted >= 0
        token_count += emitted
    return token_count + transducer.finish(state)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=st.lists(edge_case_texts, max_size=5))
def test_token_counts_match_library(transducer, encode, texts):
    assert transducer.count(texts).tolist() == [len(encode(text)) for text in texts]


@pytest.mark.parametrize("size", [1, 7, 50])
def test_input_can_be_split_at_any_byte(transducer, encode, size):
    text = "".join(
        random.Random(size).choices(EDGE_CASE_FRAGMENTS, k=300 * min(size, 10))
    )
    assert count_tokens_in_chunks(transducer, text, size) == len(encode(text))


def test_counts_match_library_across_unicode_range(transducer, encode):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    texts = [f"a{chr(code)}'s{chr(code) * 2}!" for code in code_points]
    assert transducer.count(texts).tolist() == [len(encode(text)) for text in texts]


def test_very_long_words(transducer, encode):
    long_word = "".join(random.Random(0).choices("acgt", k=300_000))
    texts = [long_word, "a" * 1001, "ha" * 777, "=" * 999 + "x", "語" * 500, "'" * 300]
    assert transducer.count(texts).tolist() == [len(encode(text)) for text in texts]


def test_transition_table_resets_when_full(tokenizer, encode):
    text = "".join(random.Random(1).choices("etaoinshr", k=600))
    bounded_transducer = CountingTransducer(tokenizer, max_transitions=20)
    assert count_tokens_in_chunks(bounded_transducer, text, 40) == len(encode(text))


@pytest.mark.parametrize("seed", range(10))
def test_counts_match_library_for_random_merge_orders(tokenizer, seed):
    """Random merges over a two-letter alphabet produce overlapping merges and unreachable tokens."""
    rng = random.Random(seed)
    spec = json.loads(tokenizer.content)
    vocabulary = {
        text: token_id
        for text, token_id in spec["model"]["vocab"].items()
        if token_id < 512
    }
    tokens, merges = ["a", "b", "a</w>", "b</w>"], []
    while len(merges) < 40:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if not left.endswith("</w>") and left + right not in vocabulary:
            vocabulary[left + right] = len(vocabulary)
            tokens.append(left + right)
            merges.append([left, right])
    spec["model"] |= {"vocab": vocabulary, "merges": merges}
    tokenizer_file = TokenizerFile(json.dumps(spec | {"added_tokens": []}))
    texts = [
        "".join(rng.choices("ab", [1, seed], k=rng.randrange(120))) for _ in range(300)
    ]
    expected = [len(encoding) for encoding in tokenizer_file.load().encode_batch(texts)]
    assert CountingTransducer(tokenizer_file).count(texts).tolist() == expected


def test_composition_is_associative(transducer):
    closed_map = StateMap(b"ing", 3, State(held=b"unbelievably_long_begin").dump())
    state_maps = [
        closed_map,
        StateMap(b"nings_without_any_blank"),
        StateMap(b"'"),
        closed_map,
    ]
    for first, second, third in zip(state_maps, state_maps[1:], state_maps[2:]):
        left_associated = first.then(second, transducer).then(third, transducer)
        assert left_associated == first.then(second.then(third, transducer), transducer)
