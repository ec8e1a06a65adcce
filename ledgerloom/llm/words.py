"""Splitting whole texts into words with built-in functions. A null text has no words."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    translate,
    when,
)

# Runs of ASCII letters, digits and any characters beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """All matches of a regular expression, in order."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def tokenize_words(text: Column | str) -> Column:
    """The words between ASCII spaces and punctuation, with only A to Z in lower case."""
    # `lower` is much the faster, but would change letters beyond ASCII too.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return matches(lowered, _WORD_PATTERN)


def count_normalized_words(text: Column | str) -> Column:
    """The number of ``plain_words``."""
    return size(matches(text, _WORD_PATTERN)).cast("long")


def tokenize_string(text: str) -> list[str]:
    """The ``plain_words`` of one Python string."""
    return re.findall(_WORD_PATTERN, text.translate(_TO_LOWER))
