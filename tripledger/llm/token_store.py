"""Store a corpus as a single stream of token ids, in binary shards that support random access.

A store is a directory with ``shards/`` and a Parquet ``manifest/`` listing each shard's ``file``,
``start``, ``n_tokens`` and ``n_docs``. Each task attempt uses unique file names and Spark commits
the manifest last, so files from lost executors are never read. Shard layout (little-endian)::

    MAGIC, u64 document count
    for each document: i64 id, u8 null-id flag, u32 token count
    token ids, encoded with ``addressable_codes``
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tripledger.llm import addressable_codes, batches, pieces
from tripledger.llm.columns import select_id_and_text
from tripledger.operators.lookup import broadcast_if_small
from tripledger.session import get_task_slots
from tripledger.sources.filesystem import Folder
from tripledger.sources.readers import create_inline_table
from tripledger.sources.scratch import materialize

MAGIC = b"TOKDAC01"
SHARD_TOKENS = 2 * 1024**2
SHARDS_PER_TASK = 16
# Each task encodes a distinct word only once, so larger tasks reduce the total encoding work.
TEXT_BYTES_PER_TASK = 128 * 1024**2

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("anonymous", "?"), ("n_tokens", "<u4")])
_HEADER_BYTES = len(MAGIC) + 8


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them in ascending id order.

    A null or empty text is stored as just ``end_id``. Null ids sort first, ties are broken by text
    hash, and duplicate rows are preserved. A shard is flushed at a document boundary once it
    reaches ``shard_tokens``, so no document is split. Raises ``FileExistsError`` if ``store_dir``
    already contains a store.
    """
    spark = docs.sparkSession
    store = Folder(docs.sparkSession, store_dir)
    if store.exists("manifest"):
        raise FileExistsError(f"{store.path}/manifest")
    tokenizer_json = spark.sparkContext.broadcast(
        pieces.load_tokenizer(tokenizer_file).to_str()
    )
    uri = store.uri

    def write_partition(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for index, ids in _fill_shards(
            _encode(texts, tokenizer_json.value, end_id), shard_tokens
        ):
            file_name = f"{partition_id:06d}-{uuid4().hex}.dac"
            _write_shard(uri, file_name, index, ids)
            entry = {
                "file": file_name,
                "start": start,
                "n_tokens": len(ids),
                "n_docs": len(index),
            }
            yield pa.RecordBatch.from_pylist([{"part": partition_id} | entry])
            start += len(ids)

    schema = "part long, file string, start long, n_tokens long, n_docs long"
    shards = materialize(
        batches.map_batches(
            _range_partition_by_id(select_id_and_text(docs)), write_partition, schema
        )
    )
    _with_global_offsets(shards).hint("rebalance").write.parquet(
        f"{store.path}/manifest"
    )


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``token_ids``."""
    manifest = read_manifest(spark, store_dir)
    uri = Folder(spark, store_dir).uri

    def read_partition(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in entries for entry in batch.to_pylist()):
            with _open_shard(uri, entry["file"]) as file:
                shard = ShardReader(file)
                index, ids = shard.documents(), shard.tokens.to_numpy()
            offsets = batches.lengths_to_offsets(index["n_tokens"])
            columns = {
                "doc_id": pa.array(
                    index["doc_id"].copy(), mask=index["anonymous"].copy()
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pieces.pack_token_ids(ids, offsets),
            }
            yield pa.record_batch(columns)

    n_partitions = max(manifest.count() // SHARDS_PER_TASK, get_task_slots(spark))
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return manifest.repartition(n_partitions).mapInArrow(read_partition, schema)


def lookup_tokens(positions: DataFrame, store_dir: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position``, dropping out-of-range positions."""
    spark = positions.sparkSession
    uri = Folder(spark, store_dir).uri
    bin_sql = f"div {SHARD_TOKENS}"
    shards = read_manifest(spark, store_dir).selectExpr(
        "*",
        f"explode(sequence(start {bin_sql}, (start + n_tokens - 1) {bin_sql})) AS stretch",
    )
    in_shard = expr("position >= start AND position < start + n_tokens")
    join_condition = expr(f"position {bin_sql} = stretch") & in_shard
    distinct_positions = positions.select(col("position").cast("long")).distinct()
    matched = distinct_positions.join(
        broadcast_if_small(shards), join_condition
    ).sortWithinPartitions("position")

    def read_partition(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in requests:
            for file_name in batch["file"].unique():
                rows = batch.filter(pc.equal(batch["file"], file_name))
                with _open_shard(uri, file_name.as_py()) as file:
                    tokens = ShardReader(file).tokens
                    ids = [tokens[offset] for offset in rows["place"].to_pylist()]
                yield pa.record_batch({"position": rows["position"], "token_id": ids})

    requests = matched.selectExpr("position", "file", "position - start AS place")
    return requests.mapInArrow(read_partition, "position long, token_id long")


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the store's manifest, which has one row per shard."""
    return spark.read.parquet(f"{store_dir.rstrip('/')}/manifest")


class ShardReader:
    """Reader for an open shard. A training loop can index ``tokens`` directly, without Spark."""

    def __init__(self, file: pa.NativeFile) -> None:
        header = file.read_at(_HEADER_BYTES, 0)
        if not header.startswith(MAGIC):
            raise ValueError("not a token shard")
        self._file = file
        self._index_bytes = (
            int.from_bytes(header[len(MAGIC) :], "little") * _DOCUMENT_DTYPE.itemsize
        )
        codes_start = _HEADER_BYTES + self._index_bytes
        self.tokens = addressable_codes.CodeReader(
            lambda offset, size: file.read_at(size, codes_start + offset)
        )

    def documents(self) -> np.ndarray:
        """Read each document's (``doc_id``, ``anonymous``, ``n_tokens``) record, in order."""
        return np.frombuffer(
            self._file.read_at(self._index_bytes, _HEADER_BYTES), _DOCUMENT_DTYPE
        )


def _range_partition_by_id(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by id, targeting at most TEXT_BYTES_PER_TASK per partition.

    The partition count is a multiple of the task slots, so tasks run in full waves. Identical rows
    can appear in any order, so the source partition id acts as a salt to reduce skew.
    """
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    slots = get_task_slots(texts.sparkSession)
    n_partitions = slots * ceil((total_bytes or 1) / TEXT_BYTES_PER_TASK / slots)
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned = texts.repartitionByRange(
        n_partitions, *sort_keys, spark_partition_id()
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _encode(
    texts: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each document's id and packed token ids, terminated by ``end_id``."""
    # Spark allocates one core per task, so the tokenizer must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = pieces.CachedEncoder(
        pieces.make_library_encoder(Tokenizer.from_str(tokenizer_json))
    )
    end_token = np.array(end_id, pieces.TOKEN_ID_DTYPE).tobytes()
    for batch in batches.slice_batches(texts, "text"):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder(batch["text"]).to_pylist()
        ):
            yield doc_id, ids + end_token


def _fill_shards(
    documents: Iterable[tuple[int | None, bytes]], shard_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group documents into shards, yielding each shard's document index and token ids."""
    index = []
    buffer = bytearray()
    bytes_per_token = pieces.TOKEN_ID_DTYPE.itemsize
    for doc_id, ids in documents:
        index.append((doc_id or 0, doc_id is None, len(ids) // bytes_per_token))
        buffer += ids
        if len(buffer) >= shard_tokens * bytes_per_token:
            yield np.array(index, _DOCUMENT_DTYPE), np.frombuffer(
                buffer, pieces.TOKEN_ID_DTYPE
            )
            index, buffer = [], bytearray()
    if index:
        yield np.array(index, _DOCUMENT_DTYPE), np.frombuffer(
            buffer, pieces.TOKEN_ID_DTYPE
        )


def _with_global_offsets(shards: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global ones using a prefix sum of partition totals."""
    totals = dict(sorted(shards.groupBy("part").sum("n_tokens").collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    offsets = create_inline_table(shards.sparkSession, offsets, "part long, shift long")
    return shards.join(broadcast_if_small(offsets), "part").selectExpr(
        "file", "start + shift AS start", "n_tokens", "n_docs"
    )


def _resolve_shard_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", f"{uri}/shards"))


def _write_shard(uri: str, file_name: str, index: np.ndarray, ids: np.ndarray) -> None:
    fs, shard_dir = _resolve_shard_folder(uri)
    fs.create_dir(shard_dir)
    with fs.open_output_stream(f"{shard_dir}/{file_name}") as file:
        file.write(MAGIC + len(index).to_bytes(8, "little") + index.tobytes())
        file.write(addressable_codes.encode(ids))


def _open_shard(uri: str, file_name: str) -> pa.NativeFile:
    fs, shard_dir = _resolve_shard_folder(uri)
    return fs.open_input_file(f"{shard_dir}/{file_name}")
