"""Helpers for running vectorised code on a text column in size-bounded slices of whole rows."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from asterism.llm.arrays import lengths_to_offsets, row_sums, run_offsets
from asterism.llm.columns import clean_text, unique_column_name

WHITESPACE = b" \t\n\v\f\r"
# Approximate amount of text a task processes at once. Only a single larger text needs more memory.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Fields = Mapping[str, np.ndarray | pa.Array]
Built = TypeVar("Built")


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. ``offsets`` delimits each text in ``codes``."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, byte_offsets: np.ndarray, offsets: np.ndarray
    ) -> "Words":
        """Split UTF-8 bytes into words at ``byte_offsets`` and dictionary-encode them."""
        buffers = pa.py_buffer(byte_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(byte_offsets) - 1, *buffers)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a batch size.

    With Spark's default, a batch of texts takes tens of megabytes, and each task holds several
    copies of it outside the executor heap. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Texts must be non-null."""
    _, offset_buffer, data_buffer = (array := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text offsets. Texts must be non-null."""
    utf32 = str(text_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def is_any_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes that appear in ``members``."""
    table = bytes(value in members for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into non-empty words on any of the ASCII ``separators``."""
    data, text_offsets = text_bytes(texts)
    in_word, continues_word = _word_byte_masks(data, text_offsets, separators)
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words.cut(
        data[in_word],
        lengths_to_offsets(lengths),
        np.searchsorted(starts, text_offsets),
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-separated words in each text."""
    data, text_offsets = text_bytes(texts)
    in_word, continues_word = _word_byte_masks(data, text_offsets, WHITESPACE)
    return row_sums(in_word & ~continues_word[:-1], text_offsets)


def text_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split one or more text columns into row slices of about ``SLICE_BYTES`` each."""
    offsets = sum(text_bytes(texts)[1] for texts in columns)
    boundaries = run_offsets(offsets[:-1] // SLICE_BYTES)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def make_text_udf(
    compute: Callable[[pa.Array], Fields], schema: str
) -> Callable[[Column], Column]:
    """Wrap a function that maps texts to named fields as an Arrow UDF returning a struct."""
    struct = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct)

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for rows in text_slices(texts):
            fields = compute(texts[rows])
            columns = [fields[name] for name in struct.names]
            chunks.append(
                pa.StructArray.from_arrays(columns, struct.names).cast(arrow_type)
            )
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, struct)


def with_text_fields(
    docs: DataFrame, text_col: str, compute: Callable[[pa.Array], Fields], schema: str
) -> DataFrame:
    """Add the output fields of :func:`make_text_udf` as columns. Only text is sent to Python."""
    struct_col = unique_column_name(docs, "fields")
    # The explode blocks predicate pushdown, which would re-evaluate the UDF for each filter.
    udf_result = F.explode(
        F.array(make_text_udf(compute, schema)(clean_text(text_col)))
    )
    fields = {
        name: F.col(struct_col)[name] for name in StructType.fromDDL(schema).names
    }
    return docs.withColumn(struct_col, udf_result).withColumns(fields).drop(struct_col)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., Built], *arguments: object
) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build


def _word_byte_masks(
    data: np.ndarray, text_offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of word bytes and a mask of the byte boundaries that fall inside a word."""
    in_word = ~is_any_of(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    return in_word, continues_word
