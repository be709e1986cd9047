"""Test BPE encoding and decoding against the tokenizers library and a naive reference merge."""

import json
from hashlib import sha256
from itertools import pairwise
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, table
from tripledger.llm import batches, bpe, pieces, queries
from tripledger.llm.merge_table import MergeTable

FRAGMENTS = [
    *" \n\t\u00a0\u2003.,!'\"sSéß1Σ\u0301",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def path(request):
    return queries.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(library):
    return bpe.SpeculativeEncoder(library.to_str())


@pytest.fixture(scope="module")
def many_to_a_call(library):
    return pieces.make_library_encoder(library)


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_edge_case_round_trip_matches_library(spark, path, library):
    encoded_df = bpe.encode_documents(documents(spark, EDGE_CASE_TEXTS), path)
    for row, text in zip(
        collect_sorted(bpe.decode_documents(encoded_df, path)),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        ids = reference_token_ids(library, text)
        assert row[1:] == (
            len(ids),
            pack_ids(ids),
            library.decode(ids, skip_special_tokens=False),
        )


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_arbitrary_text_encoding_matches_library(
    library, encoder, many_to_a_call, texts
):
    for encode in (encoder, many_to_a_call):
        actual = pieces.CachedEncoder(encode)(pa.array(texts)).to_pylist()
        assert actual == [
            pack_ids(reference_token_ids(library, text)) for text in texts
        ]


def test_sample_document_digests_match_library(spark, sample_dir, sample_docs):
    library = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER))
    for row, doc in zip(
        collect_sorted(queries.bpe_round_trip(spark, sample_dir)),
        sample_docs,
        strict=True,
    ):
        ids = reference_token_ids(library, doc["text"])
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert row[1:] == (
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )


def test_decoding_matches_library_for_invalid_utf8_unknown_ids_and_null(
    spark, path, library
):
    sequences = [[], [158, 64, 222], [10**6, 500, 10**6, 501], [49407, 50256], None]
    rows = [
        (n, ids if ids is None else pack_ids(ids), "old")
        for n, ids in enumerate(sequences)
    ]
    decoded_df = bpe.decode_documents(
        table(spark, rows, "n int, token_ids binary, text string"), path
    )
    expected = [
        library.decode(ids or [], skip_special_tokens=False) for ids in sequences
    ]
    assert [row.text for row in collect_sorted(decoded_df)] == expected


def test_decoding_preserves_columns_with_arbitrary_names(spark, path, library):
    columns = ["a.b", "token_ids", "twice", "twice", "_0"]
    schema = "a int, b binary, c int, d int, e int"
    encoded_df = table(spark, [(1, pack_ids([500]), 2, 3, 4)], schema).toDF(*columns)
    decoded_df = bpe.decode_documents(encoded_df, path)
    assert decoded_df.columns == [*columns, "text"]
    assert decoded_df.collect() == [
        (1, pack_ids([500]), 2, 3, 4, library.decode([500]))
    ]


def test_only_words_that_fail_verification_are_merged(encoder):
    merged_word_counts = []

    def spy(merge_table, tokens, word_ids):
        merged_word_counts.append(len(set(word_ids)))
        return original_merge(merge_table, tokens, word_ids)

    original_merge = MergeTable._merge_in_step
    with mock.patch.object(MergeTable, "_merge_in_step", spy):
        encoder([" the", " quick", " brown", " fox"])
        encoder([" the", " ofthstthorheatreblerees"])
    assert merged_word_counts == [0, 1]


def test_full_cache_does_not_affect_results(library, encoder):
    cached_encoder = pieces.CachedEncoder(encoder)
    with mock.patch.object(pieces, "CACHE_BYTES", 300):
        for text in ["one two three four", "four five one", "six one"]:
            assert cached_encoder(pa.array([text])).to_pylist() == [
                pack_ids(reference_token_ids(library, text))
            ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_reference_bpe(seed):
    rng, ranks = Random(seed), {}
    while len(ranks) < 25:
        pair = tuple(min(rng.choices(range(3 + len(ranks)), k=3)) for _ in range(2))
        ranks.setdefault(pair, len(ranks))

    def reference_merge(tokens):
        while candidates := [
            (ranks[p], pos) for pos, p in enumerate(pairwise(tokens)) if p in ranks
        ]:
            rank, pos = min(candidates)
            tokens = [*tokens[:pos], 3 + rank, *tokens[pos + 2 :]]
        return tokens

    words = [
        rng.choices([0, 0, 1, 2], k=rng.choice([1, 2, 3, 5, 9, 70])) for _ in range(200)
    ]
    merge_table = MergeTable(
        np.array([(*pair, 3 + rank) for pair, rank in ranks.items()]), 28
    )
    offsets = batches.lengths_to_offsets(list(map(len, words)))
    tokens, offsets = merge_table.encode(np.concatenate(words), offsets)
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == list(
        map(reference_merge, words)
    )


@pytest.mark.parametrize(
    "change, message",
    [
        ({"normalizer": {"type": "Prepend", "prepend": "_"}}, "does not split"),
        ({"decoder": {"type": "Fuse"}}, "not a plain"),
    ],
)
def test_rejects_unsupported_tokenizer_config(
    spark, tmp_path, library, change, message
):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(library.to_str()) | change)
    )
    with pytest.raises(ValueError, match=message):
        bpe.encode_documents(documents(spark, []), tmp_path / "other.json")
