"""Counts over whole texts, as column expressions.

Words are runs of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  A null text counts as
an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from birdstream.llm.common import let

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return let(F.btrim(text, F.lit(WHITE_SPACE)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[\x20\x09-\x0D]+")))


def characters(text: Column, pattern: str) -> Column:
    """How many characters match a character class."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    return let(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
               lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def _covered(starts: Column) -> Column:
    """Words under three-word windows that begin at the sorted positions ``starts``."""
    steps = F.transform(starts, lambda p, k: F.least(F.lit(3).cast("long"), p - F.coalesce(F.get(starts, k - 1), p - 3)))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Each window becomes one number, its hash above and its position in the
    lowest bits, so one sort brings equal windows together: the cost is
    n log n for a text of n words, also when it repeats one word throughout.
    """
    def marked(windows: Column, low: Column) -> Column:
        same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(-low - 1) == 0, F.lit(False))
        return F.filter(windows, lambda x, k: same(x, F.get(windows, k - 1)) | same(x, F.get(windows, k + 1)))

    def count(hashes: Column, low: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: F.xxhash64(
            F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)).bitwiseAND(-low - 1).bitwiseOR(i.cast("long")))
        return let(F.sort_array(numbered), lambda windows: let(
            F.sort_array(F.transform(marked(windows, low), lambda x: x.bitwiseAND(low))), _covered))

    return let(words, lambda w: F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(
        let(F.pow(F.lit(2), F.length(F.bin(F.size(w).cast("long")))).cast("long") - 1, lambda low: count(w, low))))
