"""Expressions on points, which are ``array<double>`` columns.

They avoid array lambdas where they can, because Spark interprets those instead of compiling them.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this dimension, an unrolled sum exceeds the JVM's size limit for JIT compilation.
MAX_UNROLLED_DIMENSION = 16


def is_finite(vector: Column) -> Column:
    """Check whether the vector is non-empty with no null, NaN or infinity. Never returns null."""
    # array_contains returns null for a non-match with a null element, and NaN sorts above infinity.
    all_finite = ~F.array_contains(vector, -math.inf) & (F.array_max(vector) < math.inf)
    return all_finite.eqNullSafe(True)


def vector_status(vector: Column, dimension: int) -> Column:
    """Return the first match among ``missing``, ``wrong_dimension``, ``not_finite``, ``sound``."""
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != dimension, "wrong_dimension")
        .when(~is_finite(vector), "not_finite")
        .otherwise("sound")
    )


def squared_distance(left: str, right: str, dimension: int | None = None) -> Column:
    """Compute the squared Euclidean distance between two named vector columns.

    Returns null if their lengths differ from each other or from ``dimension``. Passing a small
    ``dimension`` unrolls the sum so that Spark can use codegen.
    """
    if dimension is not None and dimension <= MAX_UNROLLED_DIMENSION:
        terms = (
            f"pow(`{left}`[{axis}] - `{right}`[{axis}], 2)" for axis in range(dimension)
        )
        total = F.expr(" + ".join(terms))
    else:
        diffs = F.zip_with(left, right, lambda x, y: x - y)
        total = F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    if dimension is None:
        return total
    return F.when((F.size(left) == dimension) & (F.size(right) == dimension), total)
