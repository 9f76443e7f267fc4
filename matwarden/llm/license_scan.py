"""License notices by an exact set-similarity join, in SQL functions only.

A text is covered by blocks of words that overlap by half, so that any passage as long as a template
lies whole in one of them, however its lines are broken. A block matches a template if it contains
at least a given share of the template's distinct words. Words are ordered by their frequency in the
whole corpus, rarest first, and prefix, length and positional filters leave few pairs to count
without losing a match (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection").

Words are runs of digits, letters and non-ASCII characters, with A to Z in lower case. A null text
has none. Only ``doc_id`` and ``text`` are read; rows with null or repeated ids are each scanned by
themselves, and an empty table gives an empty result.
"""

import functools
import math
import operator
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matwarden.llm.expressions import ascii_lower, sanitize_text
from matwarden.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from matwarden.operators.keyed import aggregate
from matwarden.sources.scratch import keeps_only_result, materialize

# Pairs of a label and a wording.
LabeledTexts = Sequence[tuple[str, str]]

CONTAINMENT_THRESHOLD = 0.85
# The templates are broadcast, and so may hold this many words together at most.
MAX_TEMPLATE_WORDS = 100_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@keeps_only_result
def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = LICENSE_TEMPLATES,
    phrases: LabeledTexts = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, and two sorted lists of what was found.

    ``mentions`` has the ``word`` (counted from 0) and ``label`` of each place where the words of
    one of ``phrases`` follow each other. ``notices`` has the ``first_word`` and ``last_word`` of
    each block that contains ``threshold`` of a template, with its ``label`` and ``containment``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    wordings = _tokenize_labeled_texts(templates)
    if not 0 < sum(len(words) for _, words in wordings) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates must hold 1 to {MAX_TEMPLATE_WORDS} words")
    vocabulary = sorted({word for _, words in wordings for word in words})
    stride = max(len(words) for _, words in wordings)

    words = regexp_extract_all(ascii_lower(sanitize_text()), lit(_WORD_PATTERN), 0)
    scanned = materialize(
        docs.select("doc_id", words.alias("words")).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            _find_mentions(_tokenize_labeled_texts(phrases)).alias("mentions"),
            _split_into_blocks(vocabulary, stride).alias("blocks"),
        )
    )
    blocks = scanned.select(
        "row", "n_words", posexplode("blocks").alias("block", "words")
    )
    matches = _containment_join(
        blocks, wordings, _sort_words_by_frequency(blocks, vocabulary), threshold
    )
    first_word = col("block").cast("long") * stride
    last_word = least(first_word + 2 * stride, "n_words") - 1
    notice = struct(
        first_word.alias("first_word"),
        last_word.alias("last_word"),
        "label",
        "containment",
    )
    notices = aggregate(matches, ["row"], notices=sort_array(collect_set(notice)))
    return scanned.join(notices, "row", "left").selectExpr(
        "doc_id", "n_words", "mentions", "coalesce(notices, array()) AS notices"
    )


def _tokenize_labeled_texts(wordings: LabeledTexts) -> list[tuple[str, list[str]]]:
    split = [
        (label, re.findall(_WORD_PATTERN, text.encode().lower().decode()))
        for label, text in wordings
    ]
    if blank := [label for label, words in split if not words]:
        raise ValueError(f"a wording of {blank[0]} has no words")
    return split


def _find_mentions(phrases: list[tuple[str, list[str]]]) -> Column:
    nothing = array().cast("array<struct<word: bigint, label: string>>")

    def places(label: str, phrase: list[str]) -> Column:
        has_all = functools.reduce(
            operator.and_, [array_contains("words", w) for w in phrase]
        )
        starts = F.filter(
            sequence(lit(0), size("words") - 1),
            lambda start: F.slice("words", start + 1, len(phrase)) == lit(phrase),
        )
        found = transform(
            starts,
            lambda at: struct(at.cast("long").alias("word"), lit(label).alias("label")),
        )
        return when(has_all, found).otherwise(nothing)

    return sort_array(concat(nothing, *(places(*phrase) for phrase in phrases)))


def _split_into_blocks(vocabulary: list[str], stride: int) -> Column:
    """Each block's distinct words, without those that no template has and so can't count."""
    starts = sequence(lit(1), greatest(size("words") - stride, lit(1)), lit(stride))
    return transform(
        starts,
        lambda start: array_distinct(
            F.filter(
                F.slice("words", start, 2 * stride), lambda word: word.isin(vocabulary)
            )
        ),
    )


def _sort_words_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """The templates' words, by the number of blocks of the whole corpus that hold them."""
    words = blocks.select(explode("words").alias("word"))
    counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: -counts.get(word, 0))


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, list[str]]],
    order: list[str],
    threshold: float,
) -> DataFrame:
    """The blocks with the ``label`` and ``containment`` of each match, possibly several times."""
    rarity = {word: place for place, word in enumerate(order, 1)}
    sets = [
        sorted({rarity[word] for word in words}, reverse=True) for _, words in templates
    ]
    overlaps = [max(1, math.ceil(round(threshold * len(tokens), 9))) for tokens in sets]
    entries = [
        struct(lit(label), expr(f"array({', '.join(map(str, tokens))})"), lit(needed))
        for (label, _), tokens, needed in zip(templates, sets, overlaps)
    ]
    listed = blocks.sparkSession.range(1).select(inline(array(*entries)))
    # Two sets that share n tokens share one that is not among the last n - 1 of either.
    index = listed.toDF("label", "template", "needed").selectExpr(
        "*", "explode(slice(template, 1, size(template) - needed + 1)) AS token"
    )
    ranking = F.split(lit(" ".join(order)), " ")
    tokens = transform("words", lambda word: array_position(ranking, word).cast("int"))
    prefix = F.slice("tokens", 1, size("tokens") - min(overlaps) + 1)
    probes = (
        blocks.filter(size("words") >= min(overlaps))
        .withColumn("tokens", sort_array(tokens, asc=False))
        .select("*", posexplode(prefix).alias("place", "token"))
    )
    is_long_enough = size("tokens") >= col("needed")
    has_enough_left = size("tokens") - col("place") >= col("needed")
    candidates = probes.join(broadcast(index), "token").filter(
        is_long_enough & has_enough_left
    )
    overlap = size(array_intersect("tokens", "template"))
    matches = candidates.filter(overlap >= col("needed"))
    return matches.withColumn("containment", overlap / size("template"))
