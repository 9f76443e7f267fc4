"""Two-pass exact deduplication with a Bloom filter, using only built-in SQL functions.

The first pass builds a filter of potentially duplicated hashes. In the second pass, only candidate
rows that match the filter are shuffled and compared by full SHA-256; all others skip the shuffle.

Texts are duplicates if they differ only in ASCII whitespace, and null is treated as an empty
string. Each group keeps the row with the most characters, breaking ties by smallest ``doc_id``
(nulls last). Empty input produces empty output.
"""

import functools
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from matwarden.llm.bloom import MAX_WORDS, BloomFilter
from matwarden.llm.expressions import sanitize_text
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize

_TIEBREAK_COLUMNS_SQL = "-length AS shortness, doc_id IS NULL AS lacks_id, doc_id"


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` per input row.

    Scans ``doc_id`` and ``text`` once and ignores other columns. Exactly one row per group is
    marked ``kept``, even if the group contains fully identical rows.
    """
    hashes = (
        _hash_documents(docs)
        .drop("document")
        .withColumn("row", monotonically_increasing_id())
    )
    hashes = materialize(hashes)
    bloom = BloomFilter.of_repeats(hashes, "sha", max_filter_words)
    unique, candidates = bloom.split(hashes, "sha")
    groups = aggregate(
        candidates,
        ["sha"],
        best=f"min(struct({_TIEBREAK_COLUMNS_SQL}, row))",
        group_size="count(*)",
    )
    text_sha256 = "lower(hex(sha)) AS text_sha256"
    candidate_results = null_safe_join(candidates, groups, ["sha"]).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        text_sha256,
    )
    return candidate_results.union(
        unique.selectExpr("doc_id", "doc_id", "1L", "true", text_sha256)
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Keep one row per duplicate group, preserving all input columns regardless of their names.

    The input is rescanned to avoid storing or shuffling every text, so ``docs`` should be
    materialized.
    """
    hashed = _hash_documents(docs)
    bloom = BloomFilter.of_repeats(
        materialize(hashed.select("sha")), "sha", max_filter_words
    )
    unique, candidates = bloom.split(hashed, "sha")
    deduped = aggregate(
        candidates,
        ["sha"],
        document=f"min_by(document, struct({_TIEBREAK_COLUMNS_SQL}))",
    )
    return unique.select("document.*").union(deduped.select("document.*"))


def _hash_documents(docs: DataFrame) -> DataFrame:
    # Literal replacement operates on bytes, whereas a regex would decode and copy each text.
    stripped_text = functools.reduce(
        replace, map(lit, string.whitespace), sanitize_text()
    )
    return docs.select(
        struct("*").alias("document"),
        "doc_id",
        length(sanitize_text()).alias("length"),
        unhex(sha2(stripped_text, 256)).alias("sha"),
    )
