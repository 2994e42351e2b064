"""A predicate pushdown barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap named ``columns`` for a ``select`` so that downstream filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference, and may then evaluate it before earlier checks. Filters on a generator's output are
    not pushed down, and this generator emits exactly one row per input row.
    """
    return F.inline(F.array(F.struct(*columns)))
