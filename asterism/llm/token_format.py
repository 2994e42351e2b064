"""The file format for bit-packed token ids.

A file contains these sections in order. All numbers outside the blocks are little-endian int64::

    blocks            BLOCK_IDS token ids each (the last may have fewer), ``width`` bits per id
    block offsets     byte offset of each block, followed by the end offset of the last block
    document offsets  token offset of each document, followed by the total token count
    document ids      0 if the document id is null
    null flags        one byte per document: 1 if its id is null
    trailer           width, ids per block, number of blocks, number of documents, MAGIC
"""

import struct

import numpy as np
import pyarrow as pa

from asterism.llm import bit_packing
from asterism.llm.arrays import lengths_to_offsets

MAGIC = b"ASTOKEN1"
BLOCK_IDS = 1 << 16
_TRAILER = "<4q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


class TokenWriter:
    """Streams documents to ``sink``, buffering only the index and a partial block of token ids."""

    def __init__(self, sink: pa.NativeFile, width: int) -> None:
        self.sink, self.width = sink, width
        self.waiting = np.empty(0, np.uint32)
        self.block_offsets = [0]
        self.doc_ids: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self.doc_ids.append(pa.concat_arrays([doc_ids]))
        self.lengths.append(lengths)
        self.waiting = np.concatenate([self.waiting, ids])
        while len(self.waiting) >= BLOCK_IDS:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the index, and return the document and token counts."""
        if len(self.waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self.doc_ids)
        offsets = lengths_to_offsets(np.concatenate(self.lengths))
        for section in (self.block_offsets, offsets, doc_ids.fill_null(0).to_numpy()):
            self.sink.write(np.asarray(section, "<i8").tobytes())
        self.sink.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        n_blocks = len(self.block_offsets) - 1
        self.sink.write(
            struct.pack(_TRAILER, self.width, BLOCK_IDS, n_blocks, len(doc_ids), MAGIC)
        )
        return len(doc_ids), int(offsets[-1])

    def _write_block(self) -> None:
        packed = bit_packing.pack(self.waiting[:BLOCK_IDS], self.width)
        self.sink.write(packed.tobytes())
        self.block_offsets.append(self.block_offsets[-1] + len(packed))
        self.waiting = self.waiting[BLOCK_IDS:]


class TokenReader:
    """Random-access token file reader. Works without Spark, e.g. in a training data loader."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.source = source
        index_end = source.size() - _TRAILER_BYTES
        trailer = source.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.width, self.block_ids, n_blocks, n_docs, _ = struct.unpack(
            _TRAILER, trailer
        )

        n_entries = n_blocks + 2 * n_docs + 2
        index = source.read_at(
            8 * n_entries + n_docs, index_end - 8 * n_entries - n_docs
        )
        self.block_offsets, self.doc_offsets, doc_ids = np.split(
            np.frombuffer(index, "<i8", n_entries),
            [n_blocks + 1, n_blocks + n_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_entries)
        )

    def document(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index ``number``."""
        return self.ids(self.doc_offsets[number], self.doc_offsets[number + 1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"ids {start} to {stop} are outside the file")
        ids = np.empty(stop - start, "<u4")
        for block in range(start // self.block_ids, -(-stop // self.block_ids)):
            byte_start, byte_end = self.block_offsets[block : block + 2].tolist()
            packed = np.frombuffer(
                self.source.read_at(byte_end - byte_start, byte_start), np.uint8
            )
            block_start = block * self.block_ids
            low = max(start, block_start)
            high = min(stop, block_start + self.block_ids)
            indices = np.arange(low - block_start, high - block_start)
            ids[low - start : high - start] = bit_packing.unpack(
                packed, self.width, indices
            )
        return ids
