"""Splitting a backlog into batches that can be committed one at a time."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx


def split_by_arrival_time(df: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``batches`` similarly sized ``received_at`` ranges, oldest first."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    quantiles = percentile_approx("received_at", [i / batches for i in range(batches)])
    boundaries, max_received_at = df.agg(quantiles, F.max("received_at")).first()
    for upper_bound in sorted(
        {*boundaries[1:], max_received_at} if max_received_at else ()
    ):
        batch_predicate = f"received_at <= TIMESTAMP_NTZ '{upper_bound.isoformat()}'"
        yield df.filter(batch_predicate)
        df = df.filter(f"NOT {batch_predicate}")
