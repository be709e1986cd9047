"""Tests for token shards: exact round trips, random access and orphaned files from failed tasks."""

from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tripledger.llm import addressable_codes, queries
from tripledger.llm.token_store import (
    read_manifest,
    read_tokens,
    lookup_tokens,
    write_tokens,
)
from tripledger.session import get_task_slots

TEXTS = [*EDGE_CASE_TEXTS, *(generate_text(n, n * 3) for n in range(40))]
ROWS = [
    (None, "no id"),
    *((n - 5, text) for n, text in enumerate(TEXTS)),
    *[(99, "twice")] * 2,
]


def expected_token_streams(texts, end_id=0):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]
    return list(zip(accumulate(map(len, ids), initial=0), ids))


def write(spark, store_dir):
    docs = table(spark, ROWS[::-1], "doc_id long, text string")
    tokenizer_path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    write_tokens(docs, str(store_dir), tokenizer_path, end_id=50256, shard_tokens=500)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store, 100% é"
    write(spark, store_dir)
    # Simulate a partially written shard left by a failed task.
    (store_dir / "shards" / "000000-lost.dac").write_bytes(b"TOKDAC01\x05")
    return str(store_dir)


@pytest.mark.parametrize(
    "chunk_bits", [addressable_codes.CHUNK_BITS, (1, 2, 4, 1, 8, 8, 8)]
)
@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
def test_codes_round_trip_individually_and_in_bulk(size, chunk_bits):
    rng = np.random.default_rng(size)
    values = (rng.integers(2**32, size=size) >> rng.integers(33, size=size)).astype(
        "<u4"
    )
    encoded = addressable_codes.encode(values, chunk_bits)
    reader = addressable_codes.CodeReader(
        lambda offset, length: encoded[offset : offset + length]
    )
    assert list(reader) == reader.to_numpy().tolist() == values.tolist()


def test_random_access_reads_few_bytes_and_small_values_compress():
    values = (
        np.random.default_rng(0).zipf(1.2, 1_000_000).clip(max=50_000).astype("<u4")
    )
    encoded = addressable_codes.encode(values)
    read_sizes = []

    def read_at(offset, length):
        read_sizes.append(length)
        return encoded[offset : offset + length]

    index = int(np.flatnonzero(values == 50_000)[-1])
    assert addressable_codes.CodeReader(read_at)[index] == 50_000
    assert sum(read_sizes) < 200 and len(encoded) < 1.6 * len(values)


def test_documents_round_trip_in_id_order_across_shards(spark, store):
    streams = expected_token_streams([text for _, text in ROWS], 50256)
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, (offset, ids) in zip(ROWS, streams)
    ]
    assert_same_rows(read_tokens(spark, store), expected)
    assert read_manifest(spark, store).count() > 10


def test_looks_up_tokens_by_position(spark, store):
    stream = list(
        chain(
            *(
                ids.tolist()
                for _, ids in expected_token_streams([row[1] for row in ROWS], 50256)
            )
        )
    )
    positions = spark.range(-3, len(stream) + 3).toDF("position")
    assert_same_rows(lookup_tokens(positions, store), enumerate(stream))


def test_identical_rows_are_written_by_multiple_tasks(spark, tmp_path):
    docs = spark.range(0, 600, 1, 4).selectExpr("7 AS doc_id", "'once more' AS text")
    write_tokens(docs, str(tmp_path), queries.tokenizer_path(queries.BYTE_TOKENIZER))
    expected = [
        (7, offset, len(ids), ids.tobytes())
        for offset, ids in expected_token_streams(["once more"] * 600)
    ]
    assert_same_rows(read_tokens(spark, str(tmp_path)), expected)
    assert read_manifest(spark, str(tmp_path)).count() >= min(get_task_slots(spark), 2)


def test_existing_store_is_not_overwritten(spark, store):
    with pytest.raises(FileExistsError):
        write(spark, store)


def test_generated_document_checksums_match_reference_tokenizer(
    spark, sample_dir, sample_docs
):
    doc_streams = zip(
        sample_docs, expected_token_streams([doc["text"] for doc in sample_docs])
    )
    expected = [
        (doc["doc_id"], offset, len(ids), crc32(ids))
        for doc, (offset, ids) in doc_streams
    ]
    assert_same_rows(queries.stored_tokens(spark, sample_dir), expected)
