"""Text Column builders: cleaning, flags, counts, hashtags and name matching.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning steps for fan post text, applied in this order (Java regex syntax).
# 1. links: 'http' or 'www' and the non-space run after it
URL_PATTERN = r"(?U)http\S+|www\S+"
# 2. mentions: '@' and a run of letters, digits or '_'
MENTION_PATTERN = r"@[\p{L}\p{N}_]+"
# 3. emoji that contain a digit or letter: keycaps and U+2139 (information source)
KEYCAP_PATTERN = r"[0-9#*]\x{FE0F}?\x{20E3}|\x{2139}"
# 4. anything that is not a letter, number, '_', white space or . ! ? ,
SYMBOL_PATTERN = r"(?U)[^\p{L}\p{N}_\s.!?,]"
# 5. runs of white space
SPACE_RUN_PATTERN = r"(?U)\s+"

EDGE_SPACE_PATTERN = r"^\s+|\s+$"

# Plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent, surrounded by optional white space.
DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def clean_text(col: Column | str) -> Column:
    """Strip links, mentions, emoji and symbols, collapse white space; null gives ''."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.regexp_replace(c, URL_PATTERN, "")
    c = F.regexp_replace(c, MENTION_PATTERN, "")
    c = F.regexp_replace(c, KEYCAP_PATTERN, "")
    c = F.regexp_replace(c, SYMBOL_PATTERN, "")
    c = F.regexp_replace(c, SPACE_RUN_PATTERN, " ")
    return F.coalesce(F.trim(c), F.lit(""))


def strip_edges(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def normalize_name(col: Column | str) -> Column:
    """Name used for alias matching: edges stripped and lower-cased; '' becomes null."""
    n = F.lower(strip_edges(col))
    return F.when(n != "", n)


def parse_flag(col: Column | str) -> Column:
    """True only when the text lower-cased is exactly 'true'; null gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c) == F.lit("true"), F.lit(False))


def to_int_safe(col: Column | str) -> Column:
    """Read a decimal number and truncate toward zero; anything unreadable gives 0.

    Blank, null, junk, NaN, infinite and out-of-range values all give 0.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_double = F.when(c.rlike(DECIMAL_NUMBER_PATTERN), c.try_cast("double"))
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    truncated = F.when(finite, as_double.try_cast("bigint"))
    return F.coalesce(truncated, F.lit(0).cast("bigint"))


def split_hashtags(col: Column | str) -> Column:
    """Split raw hashtag text on ',' and strip each item; null or '' gives [].

    Empty items are kept, and brackets and quotes stay part of the items.
    """
    c = F.col(col) if isinstance(col, str) else col
    items = F.transform(F.split(c, ",", -1), lambda x: strip_edges(x))
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(items)
