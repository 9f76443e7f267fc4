"""A naive Bayes model of letter trigrams that scores texts for language identification."""

import functools
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract
from pyspark.sql.types import ArrayType, DoubleType, StructType

from matwarden.llm.batches import (
    to_code_points,
    lengths_to_offsets,
    split_batches_by_size,
)
from matwarden.llm.expressions import sanitize_text
from matwarden.operators.keyed import aggregate
from matwarden.sources.shipping import map_batches

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"
# Together with the fixed feature count, this caps the model shipped to tasks at 64 MB.
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# Expected fraction of random trigrams in any language, such as those in names or quotations.
_NOISE = 0.1
# Trigrams overlap and repeat, so each counts as a third of an independent observation, with
# diminishing weight beyond roughly this many. This keeps confidence low for mixed-language text.
_SATURATION = 600
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios of each feature in each of ``languages``, relative to random text."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def classes(self) -> list[str]:
        """The class labels: `UNDETERMINED`, representing random text, followed by the languages."""
        return [UNDETERMINED, *self.languages]

    @classmethod
    def fit(cls, examples: DataFrame) -> "LanguageModel":
        """Fit trigram counts on every full ``text`` whose ``lang`` `parse_language_code` accepts.

        Raises:
            ValueError: the examples contain more than `MAX_LANGUAGES` languages.
        """
        labeled = examples.select(
            parse_language_code("lang").alias("lang"), sanitize_text().alias("text")
        )
        labeled = labeled.filter(col("lang") != UNDETERMINED)
        if labeled.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
        partial_counts = map_batches(
            labeled, _count_features, "lang string, feature long, seen long"
        )
        totals = aggregate(
            partial_counts, ["lang", "feature"], seen="sum(seen)"
        ).toArrow()
        languages = sorted(pc.unique(totals["lang"]).to_pylist())
        language_indices = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
        counts[language_indices, totals["feature"].to_numpy()] = totals[
            "seen"
        ].to_numpy()
        ratios = counts / counts.mean(axis=1, keepdims=True)
        return cls(tuple(languages), np.log((1 - _NOISE) * ratios + _NOISE))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with its letter count (``letters``) and ``evidence``.

        ``evidence`` holds a log-likelihood for each of `classes`, relative to the first class.
        """
        schema = StructType(list(df.drop("text").schema)).add("letters", "long")
        return map_batches(
            df, self._score, schema.add("evidence", ArrayType(DoubleType()))
        )

    def _score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_size(batches, "text", _BATCH_BYTES):
            features, letter_counts = _extract_trigram_features(chunk["text"])
            nonempty_rows = np.flatnonzero(letter_counts)
            starts = lengths_to_offsets(letter_counts)[nonempty_rows]
            evidence = np.zeros((len(chunk), len(self.classes)))
            for class_index, ratios in enumerate(self.log_ratios, 1):
                evidence[nonempty_rows, class_index] = np.add.reduceat(
                    ratios[features], starts, dtype=float
                )
            evidence /= 3 * (1 + letter_counts[:, None] / _SATURATION)
            scored = chunk.drop_columns("text").append_column(
                "letters", pa.array(letter_counts)
            )
            yield scored.append_column("evidence", pa.array(list(evidence)))


def parse_language_code(tag: Column | str) -> Column:
    """Extract the lowercase two- or three-letter code from a tag like ``pt-BR``, or return null."""
    code = regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return nullif(code, lit(""))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in split_batches_by_size([language_batch], "text", _BATCH_BYTES):
                features, _ = _extract_trigram_features(chunk["text"])
                counts[language.as_py()] += np.bincount(
                    features, minlength=_NUM_FEATURES
                )
    for language, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        labels = pa.repeat(language, len(features))
        yield pa.record_batch(
            {"lang": labels, "feature": features, "seen": feature_counts[features]}
        )


def _extract_trigram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the hashed trigram centered on each letter, and the count per text."""
    code_points, lengths = to_code_points([f" {text} " for text in texts.to_pylist()])
    symbols = _letters().take(code_points)
    # The multipliers are the first three primes of xxHash32.
    hashes = symbols[:-2] * np.uint32(0x9E3779B1) + symbols[1:-1]
    hashes = (hashes * np.uint32(0x85EBCA77) + symbols[2:]) * np.uint32(0xC2B2AE3D)
    letter_positions = np.flatnonzero(symbols[1:-1] != 0)
    features = (hashes[letter_positions] >> np.uint32(32 - _FEATURE_BITS)).astype(
        np.intp
    )
    return features, np.diff(
        np.searchsorted(letter_positions, lengths_to_offsets(lengths))
    )


@functools.cache
def _letters() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table
