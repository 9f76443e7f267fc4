"""Test how much of a whitespace-free text is rescanned when composing its chunks' state maps."""

import base64
import random

import pyarrow as pa

from matwarden.llm.token_counts import (
    CHUNK_BYTES,
    _compose_state_maps,
    _compute_state_maps,
)
from matwarden.llm.transducer import CountingTransducer


def test_composition_rescans_little_of_whitespace_free_text(
    tokenizer, encode, monkeypatch
):
    # Synthetic base64 data.
    text = base64.b64encode(random.Random(0).randbytes(6 * CHUNK_BYTES)).decode()
    data, scanned_sizes = f" {text} ".encode(), []
    chunks = [
        {"row": 0, "block": index // 3, "head": data[start : start + CHUNK_BYTES]}
        for index, start in enumerate(range(0, len(data), CHUNK_BYTES))
    ]
    state_maps = list(
        _compute_state_maps(
            [pa.RecordBatch.from_pylist(chunks)], tokenizer, CHUNK_BYTES
        )
    )

    def spy_on(method):
        return lambda self, state, data: scanned_sizes.append(len(data)) or method(
            self, state, data
        )

    for name in ("feed", "finish"):
        monkeypatch.setattr(
            CountingTransducer, name, spy_on(getattr(CountingTransducer, name))
        )
    block_totals = _compose_state_maps(
        state_maps, tokenizer, ["row", "block"], only_total=True
    )
    (doc_total,) = _compose_state_maps(
        block_totals, tokenizer, ["row"], only_total=True
    )
    assert doc_total["tokens"].to_pylist() == [len(encode(text))]
    assert sum(scanned_sizes) < len(data) / 50
