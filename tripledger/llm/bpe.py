"""Byte-pair encoding and decoding of documents, matching the output of the tokenizers library.

Each uncached piece of text goes through the tokenizer file's normaliser and pre-tokenizer, then
``MergeTable`` applies the merges. Decoding is a single array lookup. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripledger.llm import batches, pieces
from tripledger.llm.columns import select_id_and_text
from tripledger.llm.merge_table import MergeTable


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise a code point from 256 upwards."""
    extra_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(extra_code_points))
        for byte in range(256)
    ]


BYTE_ALPHABET = _build_byte_alphabet()


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decoded: bool = False
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and the packed ``token_ids``.

    The file must hold a byte-level BPE tokenizer. Special tokens are not added, but are recognised
    if they appear in the text. Null or empty text yields no tokens. Set ``decoded`` to add the same
    ``text`` column as :func:`decode_documents` without a second Python worker per task.
    """
    broadcast_spec = _broadcast_tokenizer_spec(docs, tokenizer_file)

    def make_transform() -> batches.BatchFunction:
        encoder = pieces.CachedEncoder(SpeculativeEncoder(broadcast_spec.value))
        decoder = Decoder(broadcast_spec.value) if decoded else None

        def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            batch = batch.set_column(1, "token_ids", encoder(batch["text"]))
            return (
                batch.append_column("text", decoder(batch["token_ids"]))
                if decoded
                else batch
            )

        return encode_batch

    schema = "doc_id long, token_ids binary" + ", text string" * decoded
    encoded = batches.map_slices(
        select_id_and_text(docs), "text", make_transform, schema
    )
    n_tokens_expr = (
        f"octet_length(token_ids) div {pieces.TOKEN_ID_DTYPE.itemsize} AS n_tokens"
    )
    return encoded.selectExpr("doc_id", n_tokens_expr, *encoded.columns[1:])


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``token_ids`` into a ``text`` column, replacing any existing one.

    Special tokens are kept and unknown ids are skipped; null decodes to an empty string. A
    byte-level decoder restores the original bytes; without a decoder, tokens are joined with
    spaces. All other columns are preserved, regardless of their names.
    """
    broadcast_spec = _broadcast_tokenizer_spec(encoded, tokenizer_file)

    def make_transform() -> batches.BatchFunction:
        decoder = Decoder(broadcast_spec.value)
        return lambda batch: batch.append_column("text", decoder(batch["token_ids"]))

    passthrough = encoded.drop("text")
    renamed = batches.rename_by_position(passthrough, but="token_ids")
    schema = renamed.select("*").schema.add("text", "string")
    return batches.map_slices(renamed, "token_ids", make_transform, schema).toDF(
        *passthrough.columns, "text"
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the ``encode_documents`` columns plus ``ids_sha256`` and ``decoded_sha256``.

    The digests let a consumer verify that its own tokenizer decodes the ids identically.
    """
    decoded = encode_documents(docs, tokenizer_file, decoded=True)
    digests = (
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )
    return decoded.selectExpr("doc_id", "n_tokens", *digests, "token_ids")


def _broadcast_tokenizer_spec(df: DataFrame, tokenizer_file: str):
    """Validate that the tokenizer uses only supported features, then broadcast its JSON."""
    spec_json = pieces.load_tokenizer(tokenizer_file).to_str()
    spec = json.loads(spec_json)
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and '"ByteLevel"' in json.dumps(spec["pre_tokenizer"])
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not (
            spec["normalizer"] and any(token["normalized"] for token in added_tokens)
        )
    )
    if not is_supported:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return df.sparkSession.sparkContext.broadcast(spec_json)


class SpeculativeEncoder:
    """Encodes pieces of text into packed token ids."""

    def __init__(self, spec_json: str) -> None:
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        merges = [
            (vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]
        ]
        vocab_size = max([*vocab.values(), *self._added.values()]) + 1
        self._table = MergeTable(np.array(merges, np.int64).reshape(-1, 3), vocab_size)
        self._inner, self._final = np.zeros((2, 512), np.int64)
        for char in BYTE_ALPHABET:
            self._inner[ord(char)] = vocab[char]
            self._final[ord(char)] = vocab[char + suffix]

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        words, text_offsets, added_token_ids = self._words(texts)
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = batches.lengths_to_offsets(list(map(len, words)))
        symbols = self._inner[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[code_points[last_indices]]
        symbols[last_indices[list(added_token_ids)]] = list(added_token_ids.values())
        token_ids, offsets = self._table.encode(symbols, offsets)
        return pieces.pack_token_ids(token_ids, offsets[text_offsets]).to_pylist()

    def _words(
        self, texts: Sequence[str]
    ) -> tuple[list[str], list[int], dict[int, int]]:
        """Return the words, per-text word offsets, and added token ids by placeholder index."""
        words, text_offsets, added_token_ids = [], [0], {}
        for text in texts:
            for part in self._added_pattern.split(text):
                if part in self._added:
                    added_token_ids[len(words)] = self._added[part]
                    words.append("?")
                else:
                    words += [
                        word for word, _ in self._split(self._normalise(part)) if word
                    ]
            text_offsets.append(len(words))
        return words, text_offsets, added_token_ids


class Decoder:
    """Decodes packed token ids into text."""

    def __init__(self, spec_json: str) -> None:
        spec = json.loads(spec_json)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._separator = b"" if spec["decoder"] else b" "
        char_to_byte = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
        # Reserve an empty last entry for out-of-range ids.
        token_bytes = [b""] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            is_byte_level = spec["decoder"] and char_to_byte.keys() >= set(token)
            content = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
            token_bytes[token_id] = self._separator + content
        self._spelled = pa.array(token_bytes, pa.large_binary())

    def __call__(self, packed_ids: pa.Array) -> pa.Array:
        token_ids, offsets = pieces.unpack_token_ids(packed_ids)
        token_bytes = self._spelled.take(np.minimum(token_ids, len(self._spelled) - 1))
        raw_texts = batches.concat_groups(token_bytes, offsets).to_pylist()
        prefix_len = len(self._separator)
        return pa.array(
            [text[prefix_len:].decode(errors="replace") for text in raw_texts],
            pa.string(),
        )
