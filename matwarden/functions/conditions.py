"""Helpers for combining boolean conditions and building CASE WHEN expressions."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when


def all_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions or boolean columns with AND. Empty input evaluates to true."""
    return functools.reduce(operator.and_, map(_to_column, conditions), lit(True))


def any_of(conditions: Iterable[Column | str]) -> Column:
    """Combine conditions or boolean columns with OR. Empty input evaluates to false."""
    return functools.reduce(operator.or_, map(_to_column, conditions), lit(False))


def first_match(
    rules: Mapping[str | None, Column | str], otherwise: str | None = None
) -> Column:
    """Return the label of the first rule whose condition (a Column or SQL string) is true."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(_to_column(condition), label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(_to_column(condition), label)
    return case_expr.otherwise(otherwise)


def _to_column(condition: Column | str) -> Column:
    return expr(condition) if isinstance(condition, str) else condition
