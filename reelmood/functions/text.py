"""Text normalization and tokenization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing characters instead of ranges lets the JVM match by table lookup, several times faster.
_DISALLOWED_CHARS_PATTERN = f"[^{string.ascii_lowercase}{string.digits} ]"

# Non-space characters retained by normalization. U+0130 and U+212A lowercase to "i" and "k".
_ALLOWED_CHARS = r"A-Za-z0-9\x{130}\x{212A}"
_NORMALIZES_TO_SPACES = rf"^[^{_ALLOWED_CHARS} ]*+ [^{_ALLOWED_CHARS}]*+\z"

HASHTAG = r"#([\p{L}\p{N}_]+)"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def normalize(text: Column | str) -> Column:
    """Lowercase the text and remove all characters except a-z, 0-9 and spaces.

    Characters are removed, not replaced: ``Isn't`` becomes ``isnt`` and tab-separated words merge.
    """
    return F.regexp_replace(F.lower(null_to_empty(text)), _DISALLOWED_CHARS_PATTERN, "")


def tokenize(text: Column | str) -> Column:
    """Split the normalized text on each space, preserving order and duplicates.

    Leading and interior empty tokens are kept; trailing ones are dropped. Empty text yields one
    empty token, while text containing only spaces yields no tokens.
    """
    return F.when(
        F.regexp_like(text, F.lit(_NORMALIZES_TO_SPACES)),
        F.array().cast("array<string>"),
    ).otherwise(F.split(F.rtrim(normalize(text)), " "))


def distinct_terms(tokens: Column | str) -> Column:
    """Return the distinct tokens in ascending code point order."""
    return F.sort_array(F.array_distinct(tokens))


def hashtags(text: Column | str) -> Column:
    """Extract hashtags without the ``#``, preserving case and duplicates."""
    return F.regexp_extract_all(text, F.lit(HASHTAG), 1)
