"""Serialize integer arrays into one compressed payload to avoid per-row shuffle overhead."""

import numpy as np
import zstandard

_HEADER = np.dtype([("count", "<u4"), ("width", "u1")])


def seal(*columns: np.ndarray) -> bytes:
    """Compress 64-bit integer arrays one byte plane at a time, omitting unused high planes."""
    columns = [np.ascontiguousarray(column).view(np.uint64) for column in columns]
    shapes = [
        (len(col), (int(col.max(initial=0)).bit_length() + 7) // 8) for col in columns
    ]
    n_bytes = sum(count * width for count, width in shapes)
    stream = zstandard.ZstdCompressor(level=1).compressobj(n_bytes)
    parts = [bytes([len(columns)]), np.array(shapes, _HEADER).tobytes()]
    for column, (_, width) in zip(columns, shapes, strict=True):
        for plane in range(width):
            parts.append(stream.compress(column.view(np.uint8)[plane::8].tobytes()))
            # Flush the block so that each plane gets its own entropy coding table.
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def unseal(payload: bytes) -> list[np.ndarray]:
    """Deserialize a payload from :func:`seal` into int64 arrays."""
    shapes = np.frombuffer(payload, _HEADER, payload[0], offset=1)
    planes = np.frombuffer(zstandard.decompress(payload[1 + shapes.nbytes :]), np.uint8)
    columns = []
    for count, width in shapes.tolist():
        column = np.zeros(count, np.int64)
        for plane in range(width):
            column.view(np.uint8)[plane::8], planes = planes[:count], planes[count:]
        columns.append(column)
    return columns
