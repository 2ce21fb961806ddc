"""Read and write a tokenised corpus as compressed binary files that support random access.

A corpus is a folder of ``.pfor`` files plus a Parquet table, ``manifest``, that lists each file with its global
token offset. Documents never span files. Integers are little-endian, and 64 bits wide after the blocks. File layout:

- `MAGIC`, then the concatenated token ids as `salesflow.llm.pfor` blocks, with the last block padded;
- the start offset of each block, and the end offset of the last;
- for each document, its id, its exclusive end token offset, and a one-byte flag that is 1 if the id is null;
- the block count and the document count.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    iter_chunks,
    lengths_to_offsets,
    batch_ranges,
)
from salesflow.llm.frames import sanitize_text
from salesflow.llm.pfor import BLOCK, decode_blocks, encode_blocks
from salesflow.llm.tokenizing import ID_TYPE, build_text_encoder
from salesflow.operators.ranking import running_total
from salesflow.storage import exists, resolve_hadoop_path, make_folder, materialized

MAGIC = b"TOKPFOR1"

# Token count at which the writer rolls over to a new file, and approximate token count per read batch.
FILE_TOKENS, READ_TOKENS = 1 << 24, 1 << 18

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("id_is_null", "?")])
_INT64_DTYPE = np.dtype("<i8")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = FILE_TOKENS,
) -> None:
    """Tokenise each row's ``text`` and write a new corpus to ``folder``, sorted by ascending ``doc_id``.

    Null ids sort last, ties are broken by a hash of the text, and duplicate rows are preserved. A null or empty
    text encodes to just ``end_id``. Empty input produces an empty corpus. Other columns are ignored.

    Executors write through PyArrow, which must have access to ``folder``. Each task attempt uses unique file
    names and only files from committed attempts enter the manifest, so retries after executor loss are safe.
    """
    spark = documents.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus")
    make_folder(spark, folder)
    uri = _resolve_arrow_uri(spark, folder)
    encode = build_text_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        encoded = _encode_batches(batches, encode)
        for file_index, first_batch in enumerate(encoded):
            file_name = (
                f"tokens-{partition_id:08}-{file_index:06}-{uuid.uuid4().hex}.pfor"
            )
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                n_docs, n_tokens = write_token_file(
                    stream, chain([first_batch], encoded), percentile, tokens_per_file
                )
                entry = {
                    "file": file_name,
                    "documents": n_docs,
                    "tokens": n_tokens,
                    "bytes": stream.tell(),
                }
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with materialized(
        ordered.mapInArrow(
            write_partition, "file string, documents long, tokens long, bytes long"
        )
    ) as files:
        totals = running_total(files, [], [F.asc("file")], F.col("tokens"))
        totals.selectExpr(
            *files.columns, "running_total - tokens AS start"
        ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    uri = _resolve_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from TokenFile(stream).documents(entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned = manifest.repartitionByRange(max(1, manifest.count()), "start")
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def write_token_file(
    stream: pa.NativeFile,
    batches: Iterator[pa.RecordBatch],
    percentile: float,
    tokens_per_file: int,
) -> tuple[int, int]:
    """Write ``batches`` of ``doc_id`` and ``ids`` until the file is full. Return its document and token counts."""
    sizes = []
    index_chunks = []
    n_tokens = 0
    remainder = np.empty(0, ID_TYPE)

    def write_blocks(values: np.ndarray) -> None:
        if len(values):
            data, block_sizes = encode_blocks(values, percentile)
            stream.write(data)
            sizes.append(block_sizes)

    stream.write(MAGIC)
    for batch in batches:
        data, offsets = flatten_bytes(batch["ids"])
        doc_ids = batch["doc_id"]
        ends = n_tokens + offsets[1:] // ID_TYPE.itemsize
        index_chunks.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0), ends, doc_ids.is_null()], _DOCUMENT_DTYPE
            )
        )
        values, n_tokens = np.concatenate((remainder, data.view(ID_TYPE))), int(
            ends[-1]
        )
        full_blocks, remainder = np.split(values, [len(values) // BLOCK * BLOCK])
        write_blocks(full_blocks)
        if n_tokens >= tokens_per_file:
            break
    write_blocks(np.pad(remainder, (0, -len(remainder) % BLOCK), "edge"))
    block_offsets = len(MAGIC) + lengths_to_offsets(np.concatenate(sizes))
    index = np.concatenate(index_chunks)
    for section in (
        block_offsets.astype(_INT64_DTYPE),
        index,
        np.array([len(block_offsets) - 1, len(index)], _INT64_DTYPE),
    ):
        stream.write(section.tobytes())
    return len(index), n_tokens


class TokenFile:
    """Random-access reader for a single token file."""

    def __init__(self, stream: pa.NativeFile):
        if stream.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self._stream = stream
        counts_pos = stream.size() - 2 * _INT64_DTYPE.itemsize
        n_blocks, n_docs = self._array(counts_pos, 2, _INT64_DTYPE).tolist()
        index_pos = counts_pos - n_docs * _DOCUMENT_DTYPE.itemsize
        block_offsets_pos = index_pos - (n_blocks + 1) * _INT64_DTYPE.itemsize
        if not len(MAGIC) < block_offsets_pos < index_pos < counts_pos:
            raise ValueError("the token file is cut short")
        self.index = self._array(index_pos, n_docs, _DOCUMENT_DTYPE)
        self._starts = self._array(block_offsets_pos, n_blocks + 1, _INT64_DTYPE)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, fetching only the blocks that contain them."""
        if not 0 <= start < end <= self.index["end"][-1]:
            raise IndexError(f"the file has no ids from {start} to {end}")
        block_offsets = self._starts[start // BLOCK : -(-end // BLOCK) + 1]
        data = self._array(
            block_offsets[0], block_offsets[-1] - block_offsets[0], np.dtype(np.uint8)
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK :
        ][: end - start]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches with the schema of `read_token_files`."""
        offsets = np.concatenate(([0], self.index["end"]))
        for start, end in batch_ranges(offsets, READ_TOKENS):
            entries = self.index[start:end]
            bounds = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                    ),
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        self.read(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                }
            )

    def _array(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at(count * dtype.itemsize, offset), dtype
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encode: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in iter_chunks(batch["text"]):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(start, len(texts)),
                    "ids": encode(texts),
                }
            )
            start += len(texts)


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI with a PyArrow-compatible scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
