"""Bit packing for fixed-width unsigned integers, least significant bit first."""

import numpy as np

MAX_BIT_WIDTH = 56
# Values are read eight bytes at a time, so packed data needs trailing padding.
PADDING_BYTES = 8


def min_bit_width(n_values: int) -> int:
    """Return the minimum bit width needed to encode ``n_values`` distinct values."""
    return max(1, (n_values - 1).bit_length())


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack values into bytes, storing value ``i`` in ``width`` bits at bit offset ``i * width``."""
    if not 0 <= width <= MAX_BIT_WIDTH:
        raise ValueError(f"width must be from 0 to {MAX_BIT_WIDTH}, not {width}")
    if len(values) and (values.min() < 0 or int(values.max()) >> width):
        raise ValueError(f"a value does not fit in {width} bits")
    # Eight values fill exactly ``width`` bytes, so their bit offsets are the same in every group.
    groups = np.zeros((-(-len(values) // 8), 8), np.uint64)
    groups.reshape(-1)[: len(values)] = values
    words = np.zeros((len(groups), width // 8 + 1), "<u8")
    for i in range(8):
        word_index, bit_offset = divmod(i * width, 64)
        words[:, word_index] |= groups[:, i] << np.uint64(bit_offset)
        if bit_offset + width > 64:
            words[:, word_index + 1] |= groups[:, i] >> np.uint64(64 - bit_offset)
    packed = words.view(np.uint8)[:, :width].reshape(-1)[: -(-len(values) * width // 8)]
    return np.concatenate([packed, np.zeros(PADDING_BYTES, np.uint8)])


def unpack(packed: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    """Unpack the values at ``positions`` without scanning the rest of the buffer."""
    words = np.ndarray(len(packed) - 7, "<i8", packed, strides=(1,))
    bit_offsets = positions * width
    return words[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << width) - 1)
