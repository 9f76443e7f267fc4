"""A word-end BPE tokenizer as a cascade of two transducers, from raw bytes to token counts.

The first normalizes the text and marks word boundaries, which needs only a short window. Its state
is the input it buffers because subsequent bytes could still change it: a partial character,
contraction or special token, or a character that a combining mark may follow. The second is the
`MergeAutomaton`. Input can therefore be split at any byte offset.
"""

import codecs
import functools
import json
import re
import sys
import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from matwarden.llm.batches import to_code_points, lengths_to_offsets
from matwarden.llm.merge_automaton import (
    MAX_TRANSITIONS,
    WORD_END,
    WORD_START,
    MergeAutomaton,
    MergeRules,
    Threads,
)
from matwarden.llm.vocabulary import TokenizerFile

# Character classes distinguished by the pre-tokenizer's split pattern.
_UNKNOWN, _SPACE, _LETTER, _DIGIT, _OTHER = range(5)
_CONTRACTION_PATTERN = re.compile("'s|'t|'re|'ve|'m|'ll|'d")
_MAX_CONTRACTION_LENGTH = 3
_HANGUL_JAMO = range(0x1100, 0x1200)


class State(NamedTuple):
    """The state of both transducers, portable across processes. Defaults to the start state."""

    held: bytes = b""
    threads: Threads = WORD_START

    def dump(self) -> str:
        """Serialize the state to JSON for storage in a DataFrame column."""
        return json.dumps([self.held.hex(), *self.threads])

    @classmethod
    def parse(cls, text: str) -> "State":
        """Deserialize a state produced by `dump`."""
        held_hex, *threads = json.loads(text)
        return cls(bytes.fromhex(held_hex), tuple(threads))


class CountingTransducer:
    """Computes the same token counts as the ``tokenizers`` library without producing the tokens."""

    def __init__(self, file: TokenizerFile, max_transitions: int = MAX_TRANSITIONS):
        spec = json.loads(file.content)
        self._merges = MergeAutomaton(MergeRules(spec["model"]), max_transitions)
        # Unicode tables differ between versions, so use the library's own.
        empty_vocab_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = TokenizerFile(json.dumps(empty_vocab_spec)).load()
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._lookahead = max(map(len, special_tokens), default=1)

    def feed(self, state: State, data: bytes) -> tuple[State, int]:
        """Consume ``data``, a slice of valid UTF-8; return the new state and emitted token count."""
        data = state.held + data
        text, _ = codecs.utf_8_decode(data, "strict", False)
        if not (stable_prefix := text[: self._settled_length(text)]):
            return State(data, state.threads), 0
        symbols, offsets = self._symbols([text, stable_prefix])
        threads, emitted = self._merges.run(
            state.threads, symbols[: offsets[2] - offsets[1]]
        )
        return State(data[len(stable_prefix.encode()) :], threads), int(emitted.sum())

    def finish(self, state: State, data: bytes = b"") -> int:
        """Return the number of tokens emitted from ``state`` if the text ends after ``data``."""
        symbols, _ = self._symbols([(state.held + data).decode()])
        return int(self._merges.run(state.threads, symbols)[1].sum())

    def count(self, texts: Iterable[str]) -> np.ndarray:
        """Return the token count of each complete text."""
        symbols, offsets = self._symbols(texts)
        return np.diff(
            lengths_to_offsets(self._merges.run(WORD_START, symbols)[1])[offsets]
        )

    def _symbols(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, with word ends marked, and the offsets of each text."""
        # Substitute a digit for each special token: both are one token and split from adjacent text.
        texts = (self._special.sub(" 0 ", text) for text in texts)
        texts = [
            f"{text.lower() if text.isascii() else self._normalize(text)} "
            for text in texts
        ]
        joined, (code_points, lengths) = "".join(texts), to_code_points(texts)
        char_classes = self._kinds_of(code_points)
        is_word_end = (char_classes != np.roll(char_classes, -1)) | (
            char_classes == _DIGIT
        )
        for start, end in (
            match.span() for match in _CONTRACTION_PATTERN.finditer(joined)
        ):
            if char_classes[start - 1] != _OTHER:
                is_word_end[start], is_word_end[end - 1] = False, True

        symbols = np.frombuffer(joined.encode(), np.uint8).astype(np.int16)
        char_offsets = np.append(np.flatnonzero(symbols & 0xC0 != 0x80), len(symbols))
        symbols[char_offsets[1:][is_word_end] - 1] += WORD_END
        non_space_indices = np.flatnonzero(
            np.repeat(char_classes != _SPACE, np.diff(char_offsets))
        )
        return symbols[non_space_indices], np.searchsorted(
            non_space_indices, char_offsets[lengths_to_offsets(lengths)]
        )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points. When doubled, whitespace yields no words, a digit two, others one."""
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            single_word_class = (
                _LETTER if len(self._split("a" + chr(code_point))) == 1 else _OTHER
            )
            self._kinds[code_point] = (_SPACE, single_word_class, _DIGIT)[
                len(self._split(chr(code_point) * 2))
            ]
        return self._kinds[code_points]

    def _settled_length(self, text: str) -> int:
        """Return the length of the prefix that is safe to consume regardless of later input."""
        special_spans = [
            range(m.start() + 1, m.end()) for m in self._special.finditer(text)
        ]
        special_positions = {position for span in special_spans for position in span}
        for end in range(len(text) - self._lookahead, 0, -1):
            is_near_apostrophe = (
                "'" in text[max(0, end - _MAX_CONTRACTION_LENGTH) : end + 1]
            )
            if (
                _is_normalization_boundary(text[end])
                and not is_near_apostrophe
                and end not in special_positions
            ):
                return end
        return 0


@functools.lru_cache(maxsize=1)
def compile_transducer(file: TokenizerFile) -> CountingTransducer:
    """Return the transducer for ``file``, cached per process so tasks reuse its transition table."""
    return CountingTransducer(file)


def _is_normalization_boundary(character: str) -> bool:
    """Return True if NFC cannot compose or reorder the character with the preceding one."""
    is_mark = unicodedata.category(character) in ("Mn", "Mc", "Me", "Cn")
    return not is_mark and ord(character) not in _HANGUL_JAMO
