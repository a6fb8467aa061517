"""Strict parsing of dates, timestamps and labels, and tokenization of comments."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from deskmetrics.functions.clock import to_column

# A cast alone also accepts "2024", "2024-1-5" and the year 0, so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(\.\d{1,6})?"


def parse_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces; return null if invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(rf"\A{_DATE_PATTERN}\z"), trimmed.try_cast("date"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with up to six fractional digits; return null if invalid."""
    text = to_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def normalize_label(text: Column | str, labels: Sequence[str]) -> Column:
    """Map ``text`` to its canonical form in ``labels``, ignoring outer spaces and ASCII case."""
    lookup_key = translate(trim(text), ascii_uppercase, ascii_lowercase)
    label_map = map_from_arrays(
        lit([label.lower() for label in labels]), lit(list(labels))
    )
    return try_element_at(label_map, lookup_key)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order; empty if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def has_letter(text: Column | str) -> Column:
    """Check whether the text contains a Unicode letter."""
    return to_column(text).rlike(r"\p{L}")


def extract_words(text: Column | str) -> Column:
    """Extract all words (maximal runs of letters) from the text, lowercased and in order."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda word: lower(word)
    )
