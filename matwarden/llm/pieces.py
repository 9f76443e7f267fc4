"""Tokenize documents and split them into pieces that fit in a training sequence."""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matwarden.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)
from matwarden.llm.expressions import sanitize_text
from matwarden.llm.vocabulary import TokenizerFile
from matwarden.llm.word_encoder import WordEncoder
from matwarden.sources.shipping import map_batches

# The dtype of token ids stored in a binary column.
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 1 << 22


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and
    ``ids`` (encoded as `ID_TYPE`).

    ``end_id`` is appended to every document, so a null or empty text yields just that token. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder. Only ``doc_id``
    and ``text`` are read; rows with null or duplicate ids each get their own pieces.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return map_batches(
        texts,
        _tokenize_and_split,
        StructType([texts.schema[0], *piece_schema]),
        tokenizer=tokenizer,
        by_word=tokenizer.is_word_end_bpe(),
        capacity=capacity,
        end_id=end_id,
    )


@functools.lru_cache(maxsize=1)
def _get_word_encoder(file: TokenizerFile) -> WordEncoder:
    return WordEncoder(file)


def _encode_full_texts(
    texts: pa.Array, file: TokenizerFile
) -> tuple[np.ndarray, np.ndarray]:
    encode = functools.partial(file.load().encode, add_special_tokens=False)
    ids = [np.array(encode(text).ids, ID_TYPE) for text in texts.to_pylist()]
    return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    tokenizer: TokenizerFile,
    by_word: bool,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        if by_word:
            ids, lengths = _get_word_encoder(tokenizer).encode(batch["text"])
        else:
            ids, lengths = _encode_full_texts(batch["text"], tokenizer)
        ids = np.insert(ids, np.cumsum(lengths), end_id).astype(ID_TYPE, copy=False)
        piece_counts = lengths // capacity + 1
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.minimum(
            capacity, lengths[doc_idx] + 1 - piece_idx * capacity
        )
        byte_offsets = (lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": piece_lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
            }
        )
        # Arrow's pool would otherwise retain the batch's hash tables, doubling worker memory usage.
        pa.default_memory_pool().release_unused()
