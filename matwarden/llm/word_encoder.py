"""Batch encoding for word-end BPE tokenizers, at a fraction of the ``tokenizers`` library's cost.

The library spends most of its time on normalization and pre-tokenization, which its own cache does
not cover. It is therefore called only for uncached words, and plain words (those made up only of
``_LETTERS``) skip straight to the BPE merges.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from matwarden.llm.batches import lengths_to_offsets
from matwarden.llm.vocabulary import TokenizerFile

# Number of words whose token ids are cached per process (about 50 MB).
MAX_CACHED_WORDS = 1_000_000

# Letters unchanged by normalization, and punctuation that is split off the end of a word.
_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = ".,;:!?"
_WORDS_PER_CALL = 2000


class WordEncoder:
    """Produces the same token ids as the ``tokenizers`` library, without adding special tokens."""

    def __init__(self, file: TokenizerFile, max_words: int = MAX_CACHED_WORDS):
        self._tokenizer = file.load()
        self._max_words = max_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        model = self._tokenizer.model
        self._merger = Tokenizer(model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        vocabulary = self._merger.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._ends_word[token_id] = token.endswith(model.end_of_word_suffix)
        # Disable the plain-word fast path if any added token could be mistaken for a plain word.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        use_fast_path = all(
            token.content.lower().strip(_LETTERS + _PUNCTUATION)
            for token in added_tokens
        )
        self._letters = _LETTERS if use_fast_path else ""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = pc.dictionary_encode(words.flatten())
        ids = self._encode_words(encoded.dictionary).take(encoded.indices)
        text_offsets = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        return ids.flatten().to_numpy(), np.diff(text_offsets).astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. "Word," is looked up as "word" and "," for more cache hits."""
        lowercased = pc.ascii_lower(words)
        suffixes = pc.utf8_ltrim(lowercased, self._letters)
        is_plain = pc.equal(pc.ascii_rtrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(is_plain, pc.ascii_rtrim(lowercased, _PUNCTUATION), words)
        parts = pc.dictionary_encode(
            pa.concat_arrays([stems, pc.if_else(is_plain, suffixes, "")])
        )
        interleaved_indices = parts.indices.to_numpy().reshape(2, len(words)).T.ravel()
        ids = self._look_up(parts.dictionary).take(interleaved_indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, caching the first seen, which include the common ones."""
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_plain = (
            pc.binary_length(pc.utf8_ltrim(distinct_words, self._letters)).to_numpy()
            == 0
        )
        is_plain &= pc.binary_length(distinct_words).to_numpy() > 0
        plain_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_plain, ~is_plain)
        )
        misses = np.concatenate([plain_misses, other_misses])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        all_ids = pa.concat_arrays(
            [
                self._ids,
                *_encode_in_batches(self._merge, distinct_words.take(plain_misses)),
                *_encode_in_batches(self._tokenize, distinct_words.take(other_misses)),
            ]
        )
        if len(self._words) < self._max_words:
            self._words, self._ids = (
                pa.concat_arrays([self._words, distinct_words.take(misses)]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _merge(self, words: list[str]) -> pa.Array:
        """Return token ids for plain words, each of which has exactly one end-of-word token."""
        ids = np.array(
            self._merger.encode_batch_fast([" ".join(words)])[0].ids, np.uint32
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )

    def _tokenize(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.uint32())
        )


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], words: pa.Array
) -> list[pa.Array]:
    starts = range(0, len(words), _WORDS_PER_CALL)
    return [encode(words.slice(start, _WORDS_PER_CALL).to_pylist()) for start in starts]
