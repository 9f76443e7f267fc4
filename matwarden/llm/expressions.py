"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    substring,
    translate,
    unhex,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256, as a compact substitute for the text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or does not contain ``://``.
    """
    return coalesce(ascii_lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the `url_host` to the next ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _URL_PATTERN, 2), lit(""))
