"""Exact search for texts at edit distance 1, without pairwise comparisons."""

from pyspark.sql import DataFrame

from matwarden.operators.keyed import aggregate
from matwarden.sources.scratch import materialize

_DELETION_VARIANT_SQL = "if(gap = 0, text, overlay(text PLACING '' FROM gap FOR 1))"


def count_one_edit_neighbours(
    queries: DataFrame, reference: DataFrame, column: str
) -> DataFrame:
    """Count, for each query text, the reference texts that differ from it by one code point.

    Both inputs must be deduplicated and have no text in common. For each query text with at least
    one neighbour, the result has the ``neighbours`` count and the ``lowest`` neighbour.

    Each reference text is indexed by its deletion variants: the text without the character at
    position ``gap``, or the whole text for gap 0. Each bucket is aggregated to a count before the
    lookup, so the cost is linear in the number of texts, however many of them are similar.
    """
    bucket_key = ["remainder", "gap"]
    texts = queries.selectExpr(f"{column} AS text")
    positions = texts.selectExpr(
        "text", "explode(sequence(1, length(text) + 1)) AS gap"
    )
    # Every deletion within a run of equal characters gives the same variant; count only the first.
    starts_run = "(gap <= 1 OR substring(text, gap - 1, 1) <> substring(text, gap, 1))"
    lookups = materialize(
        positions.selectExpr(
            "text",
            f"""stack(3,
                'replaced', {_DELETION_VARIANT_SQL}, gap, gap <= length(text),
                'surplus', {_DELETION_VARIANT_SQL}, 0, gap <= length(text) AND {starts_run},
                'omitted', text, gap, true) AS (error, remainder, gap, applies)""",
        ).filter("applies")
    )
    variants = reference.selectExpr(
        f"{column} AS text", f"explode(sequence(0, length({column}))) AS gap"
    ).selectExpr(
        "text",
        "gap",
        f"{_DELETION_VARIANT_SQL} AS remainder",
        f"{starts_run} AS starts_run",
    )
    buckets = aggregate(
        variants.join(lookups, bucket_key, "left_semi"),
        bucket_key,
        texts="count(*)",
        run_starts="count_if(starts_run)",
        lowest="min(text)",
    )
    return aggregate(
        lookups.join(buckets, bucket_key),
        ["text"],
        neighbours="sum(if(error = 'omitted', run_starts, texts))",
        lowest="min(lowest)",
    ).withColumnRenamed("text", column)
