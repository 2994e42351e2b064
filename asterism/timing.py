"""Wall-clock timing of Spark actions."""

import time


class Stopwatch:
    """Times a ``with`` block. Spark is lazy, so the block must contain the action to be timed."""

    milliseconds: int

    def __enter__(self) -> "Stopwatch":
        self._start = time.perf_counter()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.milliseconds = int(1000 * (time.perf_counter() - self._start))
