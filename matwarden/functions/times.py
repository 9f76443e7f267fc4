"""Helpers for timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def minutes_interval_sql(minutes: int) -> str:
    """Return a SQL interval literal for the given number of minutes."""
    return f"INTERVAL '{minutes:d}' MINUTE"


def time_bucket(timestamp_col: str, interval_sql: str) -> Column:
    """Return the index of the ``interval_sql``-wide time bucket containing ``timestamp_col``."""
    return expr(f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01') div {interval_sql}")
