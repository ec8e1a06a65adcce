"""Binary shards of token ids, with Elias-Fano encoded document boundaries.

A token store is a directory containing:

* ``shards/NAME.ids``: the concatenated token ids of consecutive documents, as little-endian
  uint16, or uint32 if the vocabulary requires it. A trainer can memory-map this file directly.
* ``shards/NAME.index``: a header, then the document boundaries and ids, both Elias-Fano encoded.
* ``manifest``: a Parquet table listing the shards in order, each with its starting token offset.

Only shards listed in the manifest belong to the store. The manifest is written last and each task
attempt uses unique file names, so failed or retried tasks cannot corrupt the store. Executors
access the directory through ``pyarrow.fs``.
"""

import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ledgerloom.llm import elias_fano
from ledgerloom.llm.batches import bounded_ranges, lengths_to_offsets, text_slices
from ledgerloom.llm.encoding import EncodedBatch, TextEncoder, broadcast_encoder
from ledgerloom.llm.frames import materialise
from ledgerloom.sources.storage import Storage

_MAGIC = b"TOKIDX01"
# Magic, bytes per token id, count of leading null doc_ids, minimum doc_id, boundaries size in bytes.
_HEADER_FORMAT = "<8sBIqI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_SHARD_DOCUMENTS = 1 << 20
_IDS_PER_READ = 1 << 21


def write_token_store(
    documents: DataFrame,
    store_path: str,
    encoder: TextEncoder,
    eos_id: int = 0,
    shard_tokens: int = 1 << 28,
) -> None:
    """Encode each text in full, append ``eos_id`` and write the tokens in ascending doc_id order.

    ``store_path`` must not already exist. A shard is closed once it reaches ``shard_tokens``;
    documents never span shards. Null or empty text produces only the EOS token. Null doc_ids sort
    first, duplicate rows are preserved, and texts sharing a doc_id are ordered by hash. Other
    columns are ignored, and empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    storage = Storage(spark, store_path)
    if storage.exists(store_path):
        raise FileExistsError(store_path)
    store_path = storage.qualified(store_path)
    token_dtype = np.dtype("<u2" if max(encoder.largest_id, eos_id) < 2**16 else "<u4")
    get_encoder = broadcast_encoder(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        chunks = _iter_encoded_chunks(batches, get_encoder(), eos_id)
        for shard_index, first_chunk in enumerate(chunks):
            shard_name = (
                f"{task.partitionId():08d}-{shard_index:06d}-{task.taskAttemptId()}"
            )
            shard_chunks = _take_until_shard_full(
                chain([first_chunk], chunks), shard_tokens
            )
            shard_stats = _write_shard(
                store_path, shard_name, shard_chunks, token_dtype
            )
            yield pa.RecordBatch.from_pylist([{"shard": shard_name, **shard_stats}])

    sort_cols = ["doc_id", "tie"]
    sorted_df = (
        documents.select(
            col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    shards = sorted_df.mapInArrow(
        write_partition, "shard string, n_documents bigint, n_tokens bigint"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    materialise(shards, "shards").withColumn("start", start_offset).write.parquet(
        f"{store_path}/manifest"
    )


def read_token_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Read a token store as one row per document: doc_id, start, n_tokens and ids.

    ``start`` is the document's global token offset. ``ids`` holds its token ids, including the
    EOS token, as little-endian unsigned 32-bit integers.
    """
    store_path = Storage(spark, store_path).qualified(store_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(store_path, entry["shard"]).batches(entry["start"])

    manifest = spark.read.parquet(f"{store_path}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Random-access reader for the documents in a shard. Only the index is held in memory."""

    def __init__(self, store_path: str, shard_name: str):
        self._files, self._path = _resolve_shard_path(store_path, shard_name)
        with self._files.open_input_stream(f"{self._path}.index") as file:
            index = file.read()
        magic, width, self._n_nameless, self._first_id, bounds_size = (
            struct.unpack_from(_HEADER_FORMAT, index)
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.index is not the index of a token shard")
        self._id_type = np.dtype(f"<u{width}")
        self.boundaries = elias_fano.EliasFano(
            index[_HEADER_BYTES : _HEADER_BYTES + bounds_size]
        )
        self._id_steps = elias_fano.EliasFano(index[_HEADER_BYTES + bounds_size :])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def doc_id(self, position: int) -> int | None:
        """Return the id of the document at ``position`` in the shard."""
        if position < self._n_nameless:
            return None
        return self._first_id + self._id_steps[position - self._n_nameless]

    def position_of(self, doc_id: int) -> int | None:
        """Return the first position of ``doc_id`` in the shard, or None if it is not found."""
        position = self._n_nameless + bisect_left(
            self._id_steps, doc_id - self._first_id
        )
        return (
            position
            if position < len(self) and self.doc_id(position) == doc_id
            else None
        )

    def tokens(self, position: int, count: int = 1) -> np.ndarray:
        """Read the token ids of ``count`` documents starting at ``position``."""
        start, end = (
            self.boundaries[i] * self._id_type.itemsize
            for i in (position, position + count)
        )
        with self._files.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at(end - start, start)
        if len(data) != end - start:
            raise ValueError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(data, self._id_type)

    def batches(self, shard_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in size-bounded batches with the ``read_token_store`` schema."""
        boundaries = np.fromiter(self.boundaries, np.int64)
        lengths = np.diff(boundaries)
        for start, stop in bounded_ranges(lengths, _IDS_PER_READ):
            token_ids = self.tokens(start, stop - start).astype("<u4")
            doc_tokens = np.split(
                token_ids, boundaries[start + 1 : stop] - boundaries[start]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        map(self.doc_id, range(start, stop)), pa.int64()
                    ),
                    "start": boundaries[start:stop] + shard_offset,
                    "n_tokens": lengths[start:stop],
                    "ids": pa.array(
                        [tokens.tobytes() for tokens in doc_tokens], pa.binary()
                    ),
                }
            )


_EncodedChunk = tuple[pa.Array, EncodedBatch]


def _iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[_EncodedChunk]:
    """Yield the doc_ids and EOS-terminated tokens for each chunk of consecutive documents."""
    for batch in batches:
        for offset, texts in text_slices(batch["text"]):
            encoded = encoder.encode(texts)
            token_ids = np.insert(encoded.ids, encoded.bounds[1:], eos_id)
            bounds = encoded.bounds + np.arange(len(texts) + 1)
            yield batch["doc_id"].slice(offset, len(texts)), EncodedBatch(
                token_ids, bounds
            )


def _take_until_shard_full(
    chunks: Iterator[_EncodedChunk], shard_tokens: int
) -> Iterator[_EncodedChunk]:
    n_tokens = n_documents = 0
    for doc_ids, encoded in chunks:
        yield doc_ids, encoded
        n_tokens += len(encoded.ids)
        n_documents += len(doc_ids)
        if n_tokens >= shard_tokens or n_documents >= _MAX_SHARD_DOCUMENTS:
            return


def _write_shard(
    store_path: str, shard_name: str, chunks: Iterable[_EncodedChunk], dtype: np.dtype
) -> dict[str, int]:
    fs, path = _resolve_shard_path(store_path, shard_name)
    fs.create_dir(path.rpartition("/")[0])
    non_null_ids, lengths = [], []
    with fs.open_output_stream(f"{path}.ids") as file:
        for doc_ids, encoded in chunks:
            file.write(encoded.ids.astype(dtype).tobytes())
            non_null_ids += doc_ids.drop_null().to_pylist()
            lengths += np.diff(encoded.bounds).tolist()

    first_id = non_null_ids[0] if non_null_ids else 0
    boundaries = elias_fano.encode(lengths_to_offsets(lengths))
    header = (
        _MAGIC,
        dtype.itemsize,
        len(lengths) - len(non_null_ids),
        first_id,
        len(boundaries),
    )
    with fs.open_output_stream(f"{path}.index") as file:
        file.write(struct.pack(_HEADER_FORMAT, *header))
        file.write(boundaries)
        file.write(elias_fano.encode([doc_id - first_id for doc_id in non_null_ids]))
    return {"n_documents": len(lengths), "n_tokens": sum(lengths)}


def _resolve_shard_path(store_path: str, shard_name: str) -> tuple[FileSystem, str]:
    # Spark treats paths literally, whereas Arrow expects URIs to be percent-encoded.
    fs, root = FileSystem.from_uri(
        store_path if store_path.startswith("/") else quote(store_path, ":/@")
    )
    return fs, f"{root.rstrip('/')}/shards/{shard_name}"
