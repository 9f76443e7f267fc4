"""Test the word encoder's fast paths against the tokenizer library."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import AddedToken, Tokenizer

from matwarden.llm.vocabulary import TokenizerFile
from matwarden.llm.word_encoder import WordEncoder
from tests.llm.made_up_texts import EDGE_CASE_FRAGMENTS


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


def test_token_ids_match_library_for_uppercase_accents_and_punctuation(
    tokenizer, encode
):
    rng = random.Random(0)
    encoder = WordEncoder(tokenizer, max_words=3000)
    fragments = [*map(chr, range(0x20, 0x180)), *EDGE_CASE_FRAGMENTS, *"Jjeßé.,!?" * 20]
    for _ in range(4):
        words = [
            "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(5000)
        ]
        assert encode_texts(encoder, words) == [encode(word) for word in words]


def test_combining_accent_that_composes_only_with_lowercase_letter(tokenizer, encode):
    texts = ["J̌.", "ǰ.", "<|ENDOFTEXT|>.", "<|endoftext|>.", "a</w>b", "...", "", " "]
    assert encode_texts(WordEncoder(tokenizer), texts) == [
        encode(text) for text in texts
    ]


def test_added_token_resembling_plain_word(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.content)
    reference_tokenizer.add_tokens([AddedToken("Stop.", normalized=False)])
    texts = ["Stop.", "stop.", "nonStop.!", "go on, Stop. go"]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encode_texts(WordEncoder(TokenizerFile(reference_tokenizer.to_str())), texts)
        == expected
    )


def test_token_ids_match_library_for_sample_documents(tokenizer, encode, corpus):
    texts = (
        pq.read_table(f"{corpus}/documents.parquet")["text"].fill_null("").to_pylist()
    )
    assert encode_texts(WordEncoder(tokenizer), texts) == [
        encode(text) for text in texts
    ]
