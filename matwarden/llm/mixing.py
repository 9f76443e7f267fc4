"""Resample sources to target mixture weights using Poisson replication.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is Poisson-distributed with that mean, drawn by inverse transform sampling on a hash of the
document. The mix therefore matches its weights in expectation, needs no ranking within a source,
and is deterministic across runs and task retries.

Sizes are in UTF-8 bytes. Null or empty texts count as zero bytes but are sampled at their source's
rate; a source with only such texts can't contribute any weight and is dropped. A null source is
treated as a regular source. Duplicate rows get the same copy count. Empty input gives empty output.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from matwarden.llm.expressions import sanitize_text
from matwarden.operators.keyed import aggregate, null_safe_join
from matwarden.sources.scratch import materialize, materialize_pass
from matwarden.sources.shipping import map_batches

# Maximum copies of a document per run, the unit of work that is distributed across tasks.
_COPIES_PER_RUN = 64
# Counts beyond this many standard deviations from the mean are too rare for a 53-bit draw.
_MAX_STD_DEVS = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the size in ``bytes``, target ``share`` and sampling ``rate`` of each ``source``.

    Args:
        docs: documents with ``text`` and ``source`` columns.
        weights: relative target weights. Unlisted sources get zero weight, and the weight of
            sources without text is redistributed proportionally.
        temperature: if ``weights`` is omitted, a source's weight is ``size ** (1 / temperature)``.
            1 keeps the natural distribution, and higher values flatten it.
        epochs: the size of the mix as a multiple of the size of ``docs``.
    """
    params = [epochs, *(weights or {}).values()]
    if not (temperature > 0 and all(0 <= value < math.inf for value in params)):
        raise ValueError(
            "temperature must be positive, weights and epochs finite and not negative"
        )
    sizes = aggregate(docs, ["source"], bytes=F.sum(octet_length(sanitize_text())))
    if weights is None:
        sources = sizes.withColumn("weight", F.pow("bytes", 1 / temperature))
    else:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        sources = null_safe_join(sizes, weights_df, ["source"], "left")
    sources = materialize_pass(sources.filter("bytes > 0"))
    total_bytes, total_weight = sources.agg(F.sum("bytes"), F.sum("weight")).first()
    share = coalesce(try_divide("weight", lit(total_weight)), lit(0.0))
    rate = share * (epochs * (total_bytes or 0)) / col("bytes")
    return sources.select("source", "bytes", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each document by its sampled count and shuffle globally, keeping all columns.

    Args:
        docs: documents with ``doc_id``, ``text`` and ``source`` columns. If the id is null, the
            text seeds the sampling instead.
        rates: one mean ``rate`` per ``source``, as returned by `compute_sampling_rates`.
        numbered: whether to add or replace two columns: ``copy``, the zero-based copy index, and
            ``shuffle_key``, the hash used to partition rows and sort them within partitions.
    """
    schema = f"source {dict(rates.dtypes)['source']}, fewest long, steps array<double>"
    # Materializing gives Spark size statistics, so it broadcasts the table exactly when it's small.
    cdfs = materialize(
        map_batches(rates.select("source", "rate"), _build_poisson_tables, schema)
    )
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    hashed = docs.select(
        struct("*").alias("document"), "source", doc_hash.alias("identity")
    )
    uniform = shiftrightunsigned("identity", 11) / float(1 << 53)
    num_copies = col("fewest") + size(
        F.filter("steps", lambda cum_prob: cum_prob <= uniform)
    )
    sampled = null_safe_join(hashed, cdfs, ["source"]).select(
        "document", "identity", num_copies.alias("copies")
    )

    run_starts = expr(
        f"if(copies > 0, sequence(0L, copies - 1, {_COPIES_PER_RUN}), NULL)"
    )
    runs = sampled.withColumn("start", explode(run_starts))
    if not rates.filter(col("rate") > _COPIES_PER_RUN).isEmpty():
        # Avoid skew: a small, heavily upsampled source would otherwise explode in just a few tasks.
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        runs = runs.repartition(num_partitions, "identity", "start")
    copy_indices = expr(
        f"sequence(start, least(start + {_COPIES_PER_RUN}, copies) - 1)"
    )
    mixed = runs.withColumn("copy", explode(copy_indices))
    mixed = mixed.withColumn("shuffle_key", xxhash64("identity", "copy"))
    shuffled = mixed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    extra_cols = ["copy", "shuffle_key"] if numbered else []
    doc_cols = [
        col("document")[c].alias(c) for c in docs.columns if c.lower() not in extra_cols
    ]
    return shuffled.select(*doc_cols, *extra_cols)


def poisson_steps(mean: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution and its CDF from that count on.

    A uniform draw maps to the minimum count plus the number of CDF values at or below the draw.
    Probabilities are accumulated in log space, so means in the millions stay numerically stable.
    """
    if not mean:
        return 0, np.empty(0)
    half_width = _MAX_STD_DEVS * (math.sqrt(mean) + 1)
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width) + 1)
    log_mass = np.append(0, np.cumsum(np.log(mean / counts[1:])))
    mass = np.exp(log_mass - log_mass.max())
    return int(counts[0]), np.cumsum(mass)[:-1] / mass.sum()


def _build_poisson_tables(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        min_counts, cdfs = zip(*map(poisson_steps, batch["rate"].to_pylist()))
        cdfs = pa.array(cdfs, pa.list_(pa.float64()))
        yield pa.record_batch(
            {"source": batch["source"], "fewest": min_counts, "steps": cdfs}
        )
