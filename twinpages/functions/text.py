"""Tokenizers over text columns, written with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \W is ASCII-only, so accented and non-Latin letters separate tokens.
NON_WORD_PATTERN = r"\W+"
MIN_TOKEN_LENGTH = 2

# Runs of characters with the Unicode White_Space property (tab, CR, LF,
# no-break, em, ideographic spaces and the rest).
UNICODE_WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"

def regex_tokens(
    text: Column,
    pattern: str = NON_WORD_PATTERN,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> Column:
    """Lower-case, split at every match of ``pattern`` and drop short pieces.

    Order and repeats are kept. With the default pattern a token is a run of
    ASCII letters, digits and underscores, as with Spark ML's
    ``RegexTokenizer(pattern='\\W+', minTokenLength=2)``.
    """
    pieces = F.split(F.lower(text), pattern)
    return F.filter(pieces, lambda t: F.length(t) >= max(min_token_length, 1))


def word_set(tokens: Column) -> Column:
    """Distinct tokens in code point order."""
    return F.array_sort(F.array_distinct(tokens))


def whitespace_words(text: Column) -> Column:
    """Set of lower-case whitespace-separated words, punctuation kept.

    Null text gives null; empty or blank text gives an empty array.
    """
    pieces = F.split(F.lower(text), UNICODE_WHITESPACE_PATTERN)
    return F.array_sort(F.array_distinct(F.array_remove(pieces, "")))
