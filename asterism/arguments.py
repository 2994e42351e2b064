"""Argument validation, so that jobs fail fast before reading any data."""

from collections.abc import Collection
from numbers import Integral


def require_at_least(minimum: int, **values: int) -> None:
    """Raise ``ValueError`` unless every named value is an integer of at least ``minimum``."""
    for name, value in values.items():
        if (
            isinstance(value, bool)
            or not isinstance(value, Integral)
            or value < minimum
        ):
            raise ValueError(
                f"{name} must be an integer of at least {minimum}, not {value!r}"
            )


def require_partition_count(num_partitions: int | None) -> None:
    """Validate that ``num_partitions`` is a positive integer, or ``None`` to let Spark choose."""
    if num_partitions is not None:
        require_at_least(1, num_partitions=num_partitions)


def require_one_of(choices: Collection[str], **values: str) -> None:
    """Raise ``ValueError`` unless every named value is one of ``choices``."""
    for name, value in values.items():
        if value not in choices:
            raise ValueError(
                f"{name} must be one of {', '.join(choices)}, not {value!r}"
            )
