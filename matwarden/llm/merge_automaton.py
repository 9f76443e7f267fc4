"""Byte-pair encoding (BPE) as a deterministic transducer whose transitions emit token counts.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is the
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization"). So among the
tokens that end at a given position in a word, exactly one is compatible with its predecessor.

As in NFA simulation, a state holds one *thread* per candidate start position of the current token.
A thread tracks the bytes read since that position, the previous token, and the count of pending
(not yet emitted) tokens. A transition emits the minimum pending count across all threads. A
thread's lifetime is bounded by the longest token, so the state space is finite. Most states are
never visited, so transitions are compiled on first use, like the lazy DFA of a regex engine.
"""

from collections.abc import Mapping

import numpy as np

from matwarden.llm.batches import concat_ranges
from matwarden.llm.numbering import NOT_FOUND, KeyIndexer

# Process-independent representation of a state: one packed integer per thread.
Threads = tuple[int, ...]

# Offset added to the last byte of a word to make it a distinct symbol.
WORD_END = 256
# Initial state: at the trie root, with no previous token and no pending tokens.
WORD_START: Threads = (0,)
# The transition cache is cleared once it exceeds this many entries (about 100 MB).
MAX_TRANSITIONS = 1_500_000

_NUM_SYMBOLS = 2 * WORD_END
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_LANE_SYMBOLS, _PASS_SYMBOLS = 48, 1 << 18


class MergeRules:
    """Token trie and pair compatibility check, built from a tokenizer file's ``model`` section.

    Token ids are assigned to the base symbols first and then in merge order, so a token's id is
    also its merge priority. Node 0 is the trie root.

    Attributes:
        size: the number of tokens.
        token_at: for each node, the id of the token that ends there, or `NOT_FOUND`.
        is_inner: for each node, whether it is a prefix of a longer token.
    """

    def __init__(self, model: Mapping):
        merges = _parse_merges(model)
        self.size = _NUM_SYMBOLS + len(merges)
        self._lefts, self._rights = np.array([(0, 0)] * _NUM_SYMBOLS + merges).T
        self._merges = KeyIndexer(
            (self._lefts * self.size + self._rights)[_NUM_SYMBOLS:]
        )

        # A token that isn't the encoding of its own bytes is unreachable; omit it from the trie.
        is_valid = self.stay_apart(
            self._lefts, self._rights, until=np.arange(self.size)
        ).tolist()
        token_symbols = {symbol: (symbol,) for symbol in range(_NUM_SYMBOLS)}
        for token, (left, right) in enumerate(merges, _NUM_SYMBOLS):
            if is_valid[token] and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * _NUM_SYMBOLS + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = KeyIndexer(list(edges))
        self.token_at = np.full(len(edges) + 1, NOT_FOUND)
        self.token_at[terminal_nodes] = list(token_symbols)
        self.is_inner = np.isin(
            np.arange(len(edges) + 1), np.array(list(edges)) // _NUM_SYMBOLS
        )

    def children(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, symbol) pair, or 0 if there is no such edge."""
        return self._edges.find(nodes * _NUM_SYMBOLS + symbols) + 1

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each token pair has no merge before ``until`` that crosses its boundary.

        Undoes the tokens' own merges in reverse order to enumerate every pair that was adjacent at
        the boundary, and until which merge. Ties between equal merges go to the leftmost one.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            merge_rank = self._merges.find(left * self.size + right)
            is_merged = (merge_rank != NOT_FOUND) & (merge_rank + _NUM_SYMBOLS < until)
            is_compatible[pair_idx[is_merged]] = False
            remaining = np.flatnonzero(
                ~is_merged & (np.maximum(left, right) >= _NUM_SYMBOLS)
            )
            pair_idx = pair_idx[remaining]
            left = left[remaining]
            right = right[remaining]
            is_left_later = left > right
            until = np.where(is_left_later, left, right + 1)
            left = np.where(is_left_later, self._rights[left], left)
            right = np.where(is_left_later, right, self._lefts[right])
        return is_compatible


class MergeAutomaton:
    """Lazily compiled transition table, with traversal vectorized across many words.

    States are interned as linked lists of threads, oldest first, so equal states share an id.
    """

    def __init__(self, rules: MergeRules, max_transitions: int = MAX_TRANSITIONS):
        self._rules = rules
        self._max_transitions = max_transitions
        self._forget()

    def run(self, state: Threads, symbols: np.ndarray) -> tuple[Threads, np.ndarray]:
        """Consume ``symbols`` and return the final state and the token count emitted per symbol."""
        emitted = np.empty(len(symbols), np.int32)
        for start in range(0, len(symbols), _PASS_SYMBOLS):
            if max(len(self._transitions), len(self._states)) > self._max_transitions:
                self._forget()
            chunk = slice(start, start + _PASS_SYMBOLS)
            exit_state = self._run_lanes(
                self._number(state), symbols[chunk], emitted[chunk]
            )
            state = self._content(exit_state)
        return state, emitted

    def _forget(self) -> None:
        self._threads, self._states, self._transitions = (
            KeyIndexer(),
            KeyIndexer(),
            KeyIndexer(),
        )
        self._targets, self._emissions = np.empty((2, 0), np.int32)

    def _run_lanes(
        self, entry_state: int, symbols: np.ndarray, emitted: np.ndarray
    ) -> int:
        """Run the symbols in parallel lanes, fill ``emitted`` and return the final state id.

        Each word gets one lane, or several if it is long. Lanes start from a speculative entry
        state and are rerun if the previous lane exits in a different one. The automaton converges
        quickly regardless of its entry state, so a lane rarely needs a second rerun.
        """
        word_starts = np.append(0, np.flatnonzero(symbols[:-1] >= WORD_END) + 1)
        num_lanes = -(-np.diff(word_starts, append=len(symbols)) // _LANE_SYMBOLS)
        starts = (
            np.repeat(word_starts, num_lanes)
            + concat_ranges(np.zeros_like(num_lanes), num_lanes) * _LANE_SYMBOLS
        )
        ends = np.append(starts[1:], len(symbols))
        entry_states = np.append(
            entry_state, np.full(len(starts) - 1, self._number(WORD_START))
        )
        exit_states = np.empty_like(entry_states)
        active = np.arange(len(starts))
        while len(active):
            states = entry_states[active]
            positions = starts[active]
            while len(active):
                exit_states[active], emitted[positions] = self._step(
                    states, symbols[positions]
                )
                has_next = positions + 1 < ends[active]
                active = active[has_next]
                positions = positions[has_next] + 1
                states = exit_states[active]
            active = np.flatnonzero(entry_states[1:] != exit_states[:-1]) + 1
            entry_states[active] = exit_states[active - 1]
        return exit_states[-1]

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_compiled = len(self._transitions)
        transition_ids = self._transitions.number(states * _NUM_SYMBOLS + symbols)
        if len(self._transitions) > num_compiled:
            keys = self._transitions.keys
            new_ids = slice(num_compiled, len(self._transitions))
            if len(self._targets) < len(keys):
                self._targets = np.resize(self._targets, len(keys))
                self._emissions = np.resize(self._emissions, len(keys))
            sources, labels = np.divmod(keys[new_ids], _NUM_SYMBOLS)
            self._targets[new_ids], self._emissions[new_ids] = self._compile(
                sources, labels
            )
        return self._targets[transition_ids], self._emissions[transition_ids]

    def _compile(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the target state and emitted token count for each (state, symbol) pair."""
        rules, live_threads = self._rules, []
        last_token, total = np.full((2, len(states)), NOT_FOUND)
        emitted = np.full(len(states), np.iinfo(np.int32).max)
        rows = np.arange(len(states))
        while len(rows):
            threads, tails = self._unlink(states)
            nodes, prev_tokens, pending = self._unpack(threads)
            nodes = rules.children(nodes, symbols[rows])
            tokens = rules.token_at[nodes]
            ended = np.flatnonzero(
                (tokens != NOT_FOUND) & (last_token[rows] == NOT_FOUND)
            )
            is_valid = rules.stay_apart(
                prev_tokens[ended].clip(0), tokens[ended], until=rules.size
            )
            matched = ended[is_valid | (prev_tokens[ended] == NOT_FOUND)]
            last_token[rows[matched]], total[rows[matched]] = (
                tokens[matched],
                pending[matched] + 1,
            )
            alive = np.flatnonzero((nodes != 0) & rules.is_inner[nodes])
            live_threads.append(
                (rows[alive], nodes[alive], prev_tokens[alive], pending[alive])
            )
            np.minimum.at(emitted, rows[alive], pending[alive])
            rows = rows[tails != NOT_FOUND]
            states = tails[tails != NOT_FOUND]

        emitted = np.minimum(emitted, total)
        last_token[symbols >= WORD_END] = NOT_FOUND
        targets = self._link(self._pack(0, last_token, total - emitted), NOT_FOUND)
        for rows, nodes, prev_tokens, pending in reversed(live_threads):
            threads = self._pack(nodes, prev_tokens, pending - emitted[rows])
            targets[rows] = self._link(threads, targets[rows])
        return targets, emitted

    def _pack(
        self, nodes: np.ndarray | int, prev_tokens: np.ndarray, pending: np.ndarray
    ) -> np.ndarray:
        return (pending * (self._rules.size + 1) + prev_tokens + 1) * len(
            self._rules.token_at
        ) + nodes

    def _unpack(self, threads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        quotient, nodes = np.divmod(threads, len(self._rules.token_at))
        pending, prev_tokens = np.divmod(quotient, self._rules.size + 1)
        return nodes, prev_tokens - 1, pending

    def _link(self, threads: np.ndarray, tails: np.ndarray | int) -> np.ndarray:
        return self._states.number(tails << 32 | self._threads.number(threads))

    def _unlink(self, states: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        links = self._states.keys[states]
        return self._threads.keys[links & 0xFFFFFFFF], links >> 32

    def _number(self, threads: Threads) -> int:
        state = NOT_FOUND
        for thread in reversed(threads):
            (state,) = self._link(np.array([thread]), state)
        return state

    def _content(self, state: int) -> Threads:
        threads = []
        while state != NOT_FOUND:
            thread, state = self._unlink(state)
            threads.append(int(thread))
        return tuple(threads)


def _parse_merges(model: Mapping) -> list[tuple[int, int]]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    token_ids = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    token_ids |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    token_ids |= {
        text + model["end_of_word_suffix"]: n + WORD_END
        for text, n in token_ids.items()
    }
    if not token_ids.keys() <= model["vocab"].keys():
        raise ValueError("the vocabulary lacks tokens for single bytes")
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise ValueError("each merge must make a new token out of earlier ones")
        merges.append((token_ids[left], token_ids[right]))
        token_ids[left + right] = len(token_ids)
    return merges
