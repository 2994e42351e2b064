"""Strict parsing of numbers in text.

A decimal number is ASCII digits with an optional sign, decimal point and exponent. Spark's casts
also accept ``NaN``, ``5d``, ``0x1p3`` and control characters, but are strict for strings limited
to the characters below. Values are therefore checked against a character allowlist and then cast,
which takes linear time even on malformed input. Spaces and tabs around a number are ignored.
Unparseable values become null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from asterism.functions.vectors import is_finite

_BLANKS = r" \t"
_INTEGER_CHARACTERS = r"0123456789+\-" + _BLANKS
_DECIMAL_CHARACTERS = _INTEGER_CHARACTERS + ".eE"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces and tabs."""
    return _contains_only(text, _BLANKS)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a ``bigint``."""
    return F.when(_contains_only(text, _INTEGER_CHARACTERS), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number as the nearest ``double``, which is infinite on overflow."""
    return F.when(_contains_only(text, _DECIMAL_CHARACTERS), text.try_cast("double"))


def split_fields(text: Column, separator: str | None = None) -> Column:
    """Split on ``separator``, keeping empty fields, or by default on runs of spaces and tabs."""
    if separator is not None:
        return F.split(text, re.escape(separator))
    return F.array_remove(F.split(F.replace(text, F.lit("\t"), F.lit(" ")), " "), "")


def parse_numbers(text: Column, separator: str | None = None) -> Column:
    """Parse a line's fields as doubles. Callers must validate the result with ``is_finite``."""
    allowed_chars = _DECIMAL_CHARACTERS + re.escape(separator or "")
    numeric_text = F.when(_contains_only(text, allowed_chars), text)
    return split_fields(numeric_text, separator).try_cast("array<double>")


def parse_vector(text: Column, separator: str | None = None) -> Column:
    """Parse a line of one or more finite decimal numbers as a vector; otherwise return null."""
    numbers = parse_numbers(text, separator)
    return F.when(is_finite(numbers), numbers)


def _contains_only(text: Column, allowed_chars: str) -> Column:
    return text.rlike(rf"^[{allowed_chars}]*+\z")
