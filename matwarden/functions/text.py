"""SQL quoting and text normalization for headers, material numbers and descriptions."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    ltrim,
    regexp_replace,
    sort_array,
    split,
    translate,
)

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and brackets literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return SQL for a string literal, hex-encoded so that no character needs escaping."""
    return f"CAST(X'{text.encode().hex()}' AS string)"


def string_array_sql(values: Iterable[str]) -> str:
    """Return SQL for an array of string literals."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"


def normalize_header(header: Column) -> Column:
    """Trim a header and replace each run of internal whitespace with ``_``."""
    trimmed = regexp_replace(
        header, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )
    return regexp_replace(trimmed, f"{_WHITESPACE_PATTERN}+", "_")


def normalize_material_key(material: Column) -> Column:
    """Remove whitespace and leading zeros from a material number and uppercase ASCII letters."""
    whitespace = " \N{NO-BREAK SPACE}\t\r\n"
    uppercased = translate(
        material, string.ascii_lowercase + whitespace, string.ascii_uppercase
    )
    return ltrim(uppercased, lit("0"))


def word_set(text: Column) -> Column:
    """Return a sorted array of the distinct words in ``text``, with ASCII letters lowercased."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return sort_array(
        array_distinct(array_remove(split(lowercased, r"[ \t\r\n]+"), ""))
    )
