"""Word extraction from lines of text, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word of the book text: a maximal run of ASCII letters.
ASCII_WORD = "[A-Za-z]+"

# A word in any alphabet: a maximal run of Unicode letters (categories L*).
LETTER_WORD = "\\p{L}+"


def ascii_words(text: Column) -> Column:
    """Array of the maximal runs of ASCII letters, in line order, case kept.

    Everything else (digits, apostrophes, hyphens, underscores, accented and
    Cyrillic letters, full-width letters, the Kelvin sign) separates words.
    Words are found before any lower-casing, because lower-casing first would
    turn the Kelvin sign into an ASCII ``k``.
    """
    return F.regexp_extract_all(text, F.lit(ASCII_WORD), 0)


def ascii_prefixes(text: Column, prefix_len: int = 3) -> Column:
    """Array of the first ``prefix_len`` letters of every ASCII word of at
    least ``prefix_len`` letters, case kept.

    The match consumes the whole run of letters, so each word yields one
    prefix and shorter runs yield none.
    """
    if prefix_len < 1:
        raise ValueError("prefix length must be positive")
    pattern = f"([A-Za-z]{{{prefix_len}}})[A-Za-z]*"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def letter_words(text: Column) -> Column:
    """Array of the maximal runs of Unicode letters, case kept."""
    return F.regexp_extract_all(text, F.lit(LETTER_WORD), 0)


def ascii_lower(word: Column) -> Column:
    """Lower-cases ASCII letters only."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
