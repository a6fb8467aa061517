"""Column expressions for text processing. Each runs in time linear in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def tokenize(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return an array of all matches of ``pattern``. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null text gives one empty line."""
    return split(null_to_empty(text), "\n")


def word_ngrams(words: Column, size: int, allow_partial: bool = False) -> Column:
    """Return all space-joined n-grams of ``size`` words. Bind ``words`` with :func:`let`.

    With ``allow_partial``, a non-empty array of fewer than ``size`` words gives one shorter n-gram.
    """
    first_words = F.slice(
        words, 1, greatest(F.size(words) - size + 1, lit(int(allow_partial)))
    )
    return transform(
        first_words,
        lambda word, i: concat_ws(
            " ", word, *(get(words, i + n) for n in range(1, size))
        ),
    )


def count_duplicate_lines(text: Column | str) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(array_distinct(lines))
    )
