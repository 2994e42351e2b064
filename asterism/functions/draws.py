"""Deterministic hash-based random draws, reproducible from a row's id.

The draw ``u`` is the first 8 hex digits of the MD5 of ``<seed>:<id>``, divided by 2^32. It does
not depend on row order, partitioning or task retries. Fixed-length hex strings sort in numeric
order, so draws are compared as strings, which costs half as much as converting them to numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 8
_DRAW_UPPER_BOUND = "g"


def draw(id_col: str, seed: int | Column) -> Column:
    """Return the row's random draw as a hex string."""
    hash_input = F.concat(
        F.lit(seed).cast("string"), F.lit(":"), F.col(id_col).cast("string")
    )
    return F.substring(F.md5(hash_input), 1, _HEX_DIGITS)


def sampling_threshold(probability: Column) -> Column:
    """Return the string that a :func:`draw` sorts below if and only if ``u < probability``."""
    hex_threshold = F.lpad(
        F.lower(F.hex(F.ceil(probability * 16**_HEX_DIGITS))), _HEX_DIGITS, "0"
    )
    return F.when(probability > 1 - 16.0**-_HEX_DIGITS, _DRAW_UPPER_BOUND).otherwise(
        hex_threshold
    )
