"""Exact token counts from a finite-state transducer, with long texts counted in parallel chunks.

Each chunk is summarized as a *state map*: a function from the transducer's entry state to its exit
state and the number of tokens emitted. Maps are computed independently and their composition is
associative, so they are combined with a parallel prefix scan: compose the maps in each block, scan
the block totals, then scan each block starting from the total of the preceding blocks.

A null text is treated as empty. Only ``doc_id`` and ``text`` are read; rows with null or duplicate
ids are counted independently, and an empty input gives an empty result.
"""

import functools
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from matwarden.llm.batches import (
    lengths_to_offsets,
    split_batches_by_size,
    iter_sorted_groups,
)
from matwarden.llm.expressions import sanitize_text
from matwarden.llm.transducer import CountingTransducer, State, compile_transducer
from matwarden.llm.vocabulary import TokenizerFile
from matwarden.sources.scratch import keeps_only_result, materialize, materialize_pass
from matwarden.sources.shipping import map_batches

# With these sizes, a two-level scan covers Spark's maximum string length.
CHUNK_BYTES, BLOCK_CHUNKS = 1 << 15, 256

_BATCH_BYTES = 1 << 23
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_WHITESPACE_PATTERN = re.compile(b"[" + _WHITESPACE_BYTES + b"]")
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# After this many bytes, the transducer's state is almost always independent of its entry state.
_WARMUP_BYTES = 256
_SPECULATIVE_COUNT_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "entry": pa.string(),
        "tokens": pa.int64(),
        "exit": pa.string(),
    }
)
_STATE_MAP_SCHEMA = pa.schema(
    {
        "head": pa.binary(),
        "tokens": pa.int64(),
        "exit": pa.string(),
        "guess": _SPECULATIVE_COUNT_TYPE,
    }
)


class SpeculativeCount(NamedTuple):
    """A head's ``tokens`` and ``exit`` state from offset ``start``, assuming state ``entry`` there."""

    start: int
    entry: str
    tokens: int
    exit: str


class StateMap(NamedTuple):
    """The effect of a text segment on the transducer, for any entry state.

    Whitespace resets the transducer to its start state, so only the ``head`` before the first
    whitespace depends on the entry state; the ``tokens`` after it and the ``exit`` state do not. A
    segment without whitespace is stored entirely in ``head`` and has no fixed exit state. It is
    counted speculatively in ``guess``, which is validated during composition; those bytes are
    reprocessed only if the speculation was wrong.
    """

    head: bytes
    tokens: int = 0
    exit: str | None = None
    guess: SpeculativeCount | None = None

    def then(self, other: "StateMap", transducer: CountingTransducer) -> "StateMap":
        """Compose this map with the map of the following segment."""
        if self.exit is None:
            guess = self._guess_with(other, transducer)
            return other._replace(head=self.head + other.head, guess=guess)
        state, emitted, remaining = other._skip_ahead(
            State.parse(self.exit), transducer
        )
        if other.exit is None:
            state, remaining_tokens = transducer.feed(state, remaining)
            return self._replace(
                tokens=self.tokens + emitted + remaining_tokens, exit=state.dump()
            )
        emitted += transducer.finish(state, remaining)
        return self._replace(
            tokens=self.tokens + emitted + other.tokens, exit=other.exit
        )

    def _guess_with(
        self, other: "StateMap", transducer: CountingTransducer
    ) -> SpeculativeCount | None:
        """Return the speculative count for this head concatenated with the head of ``other``."""
        if self.guess is None:
            return other.guess and other.guess._replace(
                start=len(self.head) + other.guess.start
            )
        speculative_map = StateMap(b"", self.guess.tokens, self.guess.exit)
        composed = speculative_map.then(
            StateMap(other.head, guess=other.guess), transducer
        )
        return self.guess._replace(tokens=composed.tokens, exit=composed.exit)

    def _skip_ahead(
        self, state: State, transducer: CountingTransducer
    ) -> tuple[State, int, bytes]:
        """Apply the speculative count if valid; return the state, tokens and unprocessed bytes."""
        if self.guess is None:
            return state, 0, self.head
        state, emitted = transducer.feed(state, self.head[: self.guess.start])
        if state.dump() != self.guess.entry:
            return state, emitted, self.head[self.guess.start :]
        return State.parse(self.guess.exit), emitted + self.guess.tokens, b""


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, **chunk_options
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    """
    last_chunks_df = token_offsets(docs, tokenizer, **chunk_options).where("is_last")
    return last_chunks_df.selectExpr(
        "doc_id", "end_byte AS n_bytes", "tokens AS n_tokens"
    )


@keeps_only_result
def token_offsets(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunk_bytes: int = CHUNK_BYTES,
    block_chunks: int = BLOCK_CHUNKS,
) -> DataFrame:
    """Return ``doc_id``, ``end_byte``, cumulative ``tokens`` and ``is_last`` for each chunk.

    Use these to find where a long text exceeds a token budget. For all but the last chunk, the
    count excludes the few tokens that subsequent bytes could still change.

    Raises:
        ValueError: the tokenizer is not a word-end BPE.
    """
    if not tokenizer.is_word_end_bpe():
        raise ValueError(
            "only word-end BPE tokenizers can be compiled into a transducer"
        )
    # The leading space fixes the entry state, and the trailing space terminates the last word.
    padded_text = concat(lit(" "), sanitize_text(), lit(" ")).cast("binary")
    texts_df = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", padded_text.alias("head")
    )
    texts_df = texts_df.withColumn("n_bytes", length("head").cast("long") - 2)
    # Only multi-chunk texts are materialized and shuffled; the rest are counted map-side.
    first_pass_df = materialize(
        _with_state_maps(texts_df, tokenizer, up_to=chunk_bytes)
    )
    single_chunk_df = first_pass_df.where("exit IS NOT NULL").selectExpr(
        "doc_id", "n_bytes", "tokens", "true"
    )

    chunk_expr = (
        f"posexplode(transform(sequence(1, length(head), {chunk_bytes}),"
        f" start -> substring(head, start, {chunk_bytes}))) AS (place, head)"
    )
    chunks_df = first_pass_df.where("exit IS NULL").selectExpr(
        "row", "doc_id", "n_bytes", chunk_expr
    )
    state_maps_df = _with_state_maps(
        chunks_df.repartition("row", "place"), tokenizer, up_to=chunk_bytes
    )
    scanned_df = _prefix_scan(materialize_pass(state_maps_df), tokenizer, block_chunks)
    end_expr = f"(place + 1L) * {chunk_bytes} - 1"
    return scanned_df.selectExpr(
        "doc_id",
        f"least({end_expr}, n_bytes) AS end_byte",
        "tokens",
        f"{end_expr} > n_bytes AS is_last",
    ).union(single_chunk_df)


def _with_state_maps(
    chunks_df: DataFrame, tokenizer: TokenizerFile, up_to: int
) -> DataFrame:
    """Replace each chunk in ``head`` with its state map; those over ``up_to`` bytes stay unprocessed."""
    schema = StructType(
        [*chunks_df.drop("head").schema, *from_arrow_schema(_STATE_MAP_SCHEMA)]
    )
    return map_batches(
        chunks_df, _compute_state_maps, schema, tokenizer=tokenizer, up_to=up_to
    )


def _prefix_scan(
    state_maps_df: DataFrame, tokenizer: TokenizerFile, block_chunks: int
) -> DataFrame:
    """Compute the inclusive prefix scan of the state maps in each ``row``, ordered by ``place``."""

    def compose(df: DataFrame, keys: list[str], only_total: bool) -> DataFrame:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, "place")
        return map_batches(
            sorted_df,
            _compose_state_maps,
            df.schema,
            tokenizer=tokenizer,
            keys=keys,
            only_total=only_total,
        )

    blocks_df = state_maps_df.withColumn("block", expr(f"place DIV {block_chunks}"))
    block_totals_df = compose(blocks_df, ["row", "block"], only_total=True)
    carry_df = compose(block_totals_df, ["row"], only_total=False)
    carry_df = carry_df.withColumns({"block": col("block") + 1, "place": lit(-1)})
    return compose(blocks_df.union(carry_df), ["row", "block"], only_total=False).where(
        "place >= 0"
    )


def _compose_state_maps(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TokenizerFile,
    keys: list[str],
    only_total: bool,
) -> Iterator[pa.RecordBatch]:
    for group in iter_sorted_groups(batches, keys):
        compose = functools.partial(
            StateMap.then, transducer=compile_transducer(tokenizer)
        )
        rows = group.select(_STATE_MAP_SCHEMA.names).to_pylist()
        state_maps = [
            StateMap(
                **row | {"guess": row["guess"] and SpeculativeCount(**row["guess"])}
            )
            for row in rows
        ]
        composed = (
            [functools.reduce(compose, state_maps)]
            if only_total
            else list(accumulate(state_maps, compose))
        )
        passthrough = group.slice(len(state_maps) - len(composed)).drop_columns(
            _STATE_MAP_SCHEMA.names
        )
        yield from _attach_state_maps(passthrough, composed).select(
            group.column_names
        ).to_batches()


def _compute_state_maps(
    batches: Iterable[pa.RecordBatch], tokenizer: TokenizerFile, up_to: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "head", _BATCH_BYTES):
        transducer = compile_transducer(tokenizer)
        run_tail = functools.cache(functools.partial(_run_from_start_state, transducer))
        parts = [
            _split_at_outer_whitespace(chunk, up_to)
            for chunk in batch["head"].to_pylist()
        ]
        middle_counts = _count_tokens_by_word(
            [middle for _, middle, _ in parts], transducer
        )
        state_maps = []
        for (head, _, tail), tokens in zip(parts, middle_counts.tolist()):
            state, emitted = (None, 0) if tail is None else run_tail(tail)
            guess = (
                _count_speculatively(transducer, head)
                if tail is None and len(head) <= up_to
                else None
            )
            state_maps.append(StateMap(head, tokens + emitted, state, guess))
        yield _attach_state_maps(batch.drop_columns("head"), state_maps)


def _split_at_outer_whitespace(
    chunk: bytes, up_to: int
) -> tuple[bytes, bytes, bytes | None]:
    """Split a chunk into head, middle and tail at its first and last whitespace."""
    if len(chunk) > up_to or not (first_match := _WHITESPACE_PATTERN.search(chunk)):
        return chunk, b"", None
    last_index = max(map(chunk.rfind, _WHITESPACE_BYTES))
    return (
        chunk[: first_match.start()],
        chunk[first_match.end() : last_index],
        chunk[last_index + 1 :],
    )


def _run_from_start_state(
    transducer: CountingTransducer, data: bytes
) -> tuple[str, int]:
    state, emitted = transducer.feed(State(), data)
    return state.dump(), emitted


def _count_speculatively(
    transducer: CountingTransducer, chunk: bytes
) -> SpeculativeCount | None:
    """Count tokens in a whitespace-free chunk, predicting the state from a warm-up prefix."""
    aligned = chunk.lstrip(_UTF8_CONTINUATION_BYTES)
    warmup = aligned[:_WARMUP_BYTES]
    remaining = aligned[_WARMUP_BYTES:]
    if not remaining:
        return None
    entry_state, _ = transducer.feed(State(), warmup)
    exit_state, emitted = transducer.feed(entry_state, remaining)
    return SpeculativeCount(
        len(chunk) - len(remaining), entry_state.dump(), emitted, exit_state.dump()
    )


def _count_tokens_by_word(
    texts: list[bytes], transducer: CountingTransducer
) -> np.ndarray:
    """Count tokens per text. Words begin and end in the start state, so each distinct one runs once."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    encoded = pc.dictionary_encode(words.flatten())
    counts = transducer.count(encoded.dictionary.to_numpy(zero_copy_only=False))
    return np.diff(
        lengths_to_offsets(counts[encoded.indices.to_numpy()])[words.offsets.to_numpy()]
    )


def _attach_state_maps(
    table: pa.Table | pa.RecordBatch, state_maps: list[StateMap]
) -> pa.Table | pa.RecordBatch:
    for field, values in zip(_STATE_MAP_SCHEMA, zip(*state_maps)):
        table = table.append_column(field, pa.array(values, field.type))
    return table
