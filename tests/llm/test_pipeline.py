"""Test the five-stage pipeline end to end on synthetic documents that exercise every stage."""

import random

import pytest

import corpus_pipeline
from matwarden.sources.scratch import materialize
from tests.llm.made_up_texts import documents, with_conflicting_columns
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


def make_sample_corpus():
    """Return clean documents and, keyed by filtering stage, the documents it should remove."""
    rng = random.Random(0)

    def random_text(n_words):
        syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri"]
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))

    clean_rows = [
        (n, random_text(120), "fi", "web" if n % 10 else None) for n in range(100)
    ]
    clean_rows += [
        (100, random_text(30_000), None, "web"),
        (None, random_text(50), "fi", "web"),
    ]
    removed_by_stage = {
        "language_id": [
            (200, None),
            (201, ""),
            (202, "404 - 500"),
            (203, "язык слово " * 40),
        ],
        "exact_dedup": [
            clean_rows[1],
            (210, clean_rows[2][1]),
            (211, clean_rows[3][1].replace(" ", "", 1)),
        ],
        "near_dedup": [
            (220, f"{clean_rows[4][1]} {random_text(5)}"),
            (221, clean_rows[5][1].upper()),
        ],
    }
    return clean_rows, removed_by_stage


def test_each_stage_removes_only_expected_rows(spark, encode):
    clean_rows, removed_by_stage = make_sample_corpus()
    docs = with_conflicting_columns(
        documents(spark, sum(removed_by_stage.values(), clean_rows))
    )
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize(stage(spark, docs, None))

    for name in list(removed_by_stage):
        del removed_by_stage[name]
        expected = [row[:2] for row in sum(removed_by_stage.values(), clean_rows)]
        assert_same_rows(collect_rows(outputs[name], "doc_id", "text"), expected)
    packed = outputs.pop("packing")
    assert all(output.dtypes == input_dtypes for output in outputs.values())
    mixed = collect_rows(outputs["source_mixing"], "doc_id", "text", "lang", "source")
    assert set(mixed) <= set(clean_rows)
    assert sum(source is None for *_, source in mixed) > 20
    assert sum(length for (length,) in collect_rows(packed, "length")) == sum(
        len(encode(text)) + 1 for _, text, *_ in mixed
    )
    validate_and_count_sequences(packed, 4096)


def test_language_filter_keeps_all_rows_of_unlabeled_corpus(spark):
    rows = [
        (doc_id, text, None, source)
        for doc_id, text, _, source in make_sample_corpus()[0]
    ]
    result = corpus_pipeline.filter_languages(spark, documents(spark, rows), None)
    assert_same_rows(collect_rows(result), rows)


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
