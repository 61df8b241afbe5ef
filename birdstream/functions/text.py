"""Tokenizers for post text and text lines, as Column expressions.

Two rules are used on purpose:

* :func:`term_tokens` decides keyword matches.  Lower-case with Unicode rules
  and no locale, then take maximal runs of Unicode letters, decimal digits and
  underscore.  ``#Bitcoin`` and ``KAFKA!`` give ``bitcoin`` and ``kafka``;
  ``bitcoins`` and ``kafka_streams`` stay whole words, so they do not match.
  No Unicode normalisation: a combining accent is not a letter and splits.
* :func:`ascii_words` is the word-count tokenizer.  Lower-case, then split on
  runs of characters other than ASCII letters, digits and underscore, dropping
  trailing empty pieces and keeping a leading one.  An empty value is one empty
  word; a value without any ASCII word character has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token of keyword matching: letters, decimal digits and underscore, any script.
TERM_TOKEN = r"[\p{L}\p{Nd}_]+"
# Separators of the word-count tokenizer: anything but ASCII word characters.
ASCII_SEPARATOR = r"[^A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term_tokens(text) -> Column:
    """Array of keyword tokens of ``text``; NULL stays NULL."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_TOKEN), 0)


def term_name(text) -> Column:
    """A tracked term reduced to its tokens joined by one space ('' if none)."""
    return F.array_join(term_tokens(text), " ")


def ascii_words(text) -> Column:
    """Array of word-count tokens of ``text``; NULL stays NULL."""
    low = F.lower(_col(text))
    pieces = F.transform(F.array(F.split(low, ASCII_SEPARATOR)),
                         lambda p: F.slice(p, 1, F.size(p) - F.when(F.element_at(p, -1) == "", 1).otherwise(0)))[0]
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(~low.rlike("[A-Za-z0-9_]"), F.array().cast("array<string>"))
        .otherwise(pieces)
    )
