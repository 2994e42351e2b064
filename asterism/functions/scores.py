"""Column expressions for scores and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# The last second of the year 2099. Larger values are assumed not to be epoch seconds.
MAX_VALID_UNIX_SECONDS = 4_102_444_799


def silhouette_score(a: Column, b: Column) -> Column:
    """Return ``(b - a) / max(a, b)``: 0 if both distances are 0, null if either is null."""
    return F.when(a == b, 0.0).otherwise(F.try_divide(b - a, F.greatest(a, b)))


def to_fixed_point(score: Column) -> Column:
    """Convert a score to nine-decimal fixed point so that floating-point noise cannot break ties."""
    return (score * 1e9 + F.signum(score) * 0.5).cast("bigint")


def utc_day(seconds: Column) -> Column:
    """Convert Unix time to a UTC date, ignoring the session time zone; null outside 1970-2099."""
    day = F.date_from_unix_date((seconds / SECONDS_PER_DAY).cast("int"))
    return F.when(seconds.between(0, MAX_VALID_UNIX_SECONDS), day)
