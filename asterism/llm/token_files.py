"""Write and read a corpus as bit-packed token ids in document order."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from asterism.arguments import require_at_least, require_partition_count
from asterism.llm.arrays import run_offsets
from asterism.llm.bit_packing import min_bit_width
from asterism.llm.columns import select_id_and_text
from asterism.llm.encoding import Encoder
from asterism.llm.texts import cache_per_worker, text_slices
from asterism.llm.token_format import TokenReader, TokenWriter
from asterism.operators.skew import shuffle_partitions
from asterism.sources import binary_files
from asterism.sources.folders import qualify_path

# Approximate number of token ids that a read task unpacks at once.
IDS_PER_READ = 1 << 20

_MANIFEST_SCHEMA = "part int, file string, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    num_partitions: int | None = None,
    special_tokens_as_text: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids sorted by integer document id.

    Token ids use the minimum bit width for the vocabulary; see :mod:`asterism.llm.token_format`
    for the file format. Texts are range-partitioned by id in a single shuffle, with one file per
    partition. Returns the manifest, which orders the files by ``part`` and is committed last.
    Fails if ``folder`` already contains a manifest.

    A null or empty text is written as just ``end_id``. Null ids sort first, and rows with duplicate
    ids are all written, ordered by text. Other columns are ignored. Empty input produces an empty
    manifest. ``special_tokens_as_text`` encodes special-token strings in the input as plain text.
    """
    require_at_least(0, end_id=end_id)
    require_partition_count(num_partitions)
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    width = min_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    encoder = cache_per_worker(spark, Encoder, tokenizer_json, special_tokens_as_text)

    df = select_id_and_text(docs, id_col, text_col)
    # Partition by text too, to spread out skewed ids. Using a prefix keeps the range bounds small.
    range_keys = ["doc_id", F.substring("text", 1, 64)]
    ranged = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *range_keys
    )
    write_partition = partial(_write_part, encoder, folder, width, end_id)
    sorted_df = ranged.sortWithinPartitions("doc_id", "text").withColumn(
        "part", F.spark_partition_id()
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per token file, with its global token offset as ``start``."""
    files = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    running_total = F.sum("n_tokens").over(Window.orderBy("part"))
    return files.withColumn("start", running_total - F.col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents from a folder of token files.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``,
    unpacked to little-endian unsigned 32-bit integers for ``numpy.frombuffer``.
    """
    files = read_manifest(spark, folder).select("file", "start")
    repartitioned = files.repartition(shuffle_partitions(files))
    return repartitioned.mapInArrow(
        partial(_read_parts, qualify_path(spark, folder)), _DOCUMENTS_SCHEMA
    )


def _write_part(
    encoder: Callable[[], Encoder],
    folder: str,
    width: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next((batch for batch in batches if len(batch)), None)
    if first_batch is None:
        return
    partition_id = first_batch["part"][0].as_py()
    file_name = binary_files.unique_file_name(f"part-{partition_id:06d}", "tokens")
    with binary_files.create(f"{folder}/{file_name}") as sink:
        writer = TokenWriter(sink, width)
        for batch in chain([first_batch], batches):
            for rows in text_slices(batch["text"]):
                ids, offsets = encoder().encode(batch["text"][rows])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                writer.add(batch["doc_id"][rows], terminated_ids, np.diff(offsets) + 1)
        n_docs, n_tokens = writer.finish()
    columns = [pa.array([partition_id], pa.int32()), [file_name], [n_docs], [n_tokens]]
    yield pa.record_batch(columns, ["part", "file", "n_docs", "n_tokens"])


def _read_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with binary_files.open_seekable(f"{folder}/{entry['file']}") as source:
            reader = TokenReader(source)
            for start, end in pairwise(
                run_offsets(reader.doc_offsets[:-1] // IDS_PER_READ).tolist()
            ):
                offsets = reader.doc_offsets[start : end + 1]
                unpacked = reader.ids(offsets[0], offsets[-1])
                buffers = pa.py_buffer(4 * (offsets - offsets[0])), pa.py_buffer(
                    unpacked
                )
                ids = pa.Array.from_buffers(
                    pa.large_binary(), end - start, [None, *buffers]
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids.cast(pa.binary()),
                    }
                )
