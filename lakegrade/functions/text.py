"""Text normalization and tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    upper,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Python's string representations of missing values.
NULL_STRINGS = ("None", "nan")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` would only remove plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_in(text: Column, markers: Sequence[str]) -> Column:
    """Replace text that exactly matches one of `markers` with null."""
    return when(~text.isin(*markers), text) if markers else text


def clean_text(text: Column) -> Column:
    """Strip whitespace and convert `NULL_STRINGS` to null. Blank text becomes an empty string, not null."""
    cleaned = strip(text)
    for marker in NULL_STRINGS:
        cleaned = nullif(cleaned, lit(marker))
    return cleaned


def clean_code(text: Column) -> Column:
    """Clean a categorical code and uppercase it to match the code lists."""
    return upper(clean_text(text))


def clean_email(text: Column) -> Column:
    """Clean an email address and lowercase it for comparison."""
    return lower(clean_text(text))


def lower_or_empty(text: Column) -> Column:
    """Lowercase text for searching, treating null as an empty string."""
    return lower(coalesce(text, lit("")))


def words(text: Column) -> Column:
    """Tokenize text into lowercase words (maximal runs of letters), preserving accents."""
    return regexp_extract_all(lower_or_empty(text), lit(r"\p{L}+"), 0)


def map_first_keyword(
    text: Column, keyword_labels: Iterable[tuple[str, str]]
) -> Column:
    """Return the label of the first (keyword, label) pair whose keyword is a substring of the text, or null."""
    matches = [when(text.contains(keyword), label) for keyword, label in keyword_labels]
    return coalesce(*matches, lit(None).cast("string"))
