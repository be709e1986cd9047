"""Cached tokenization that encodes each distinct word once per task, with any encoder backend.

Texts are split into pieces at positions where a word-splitting tokenizer always ends a token. Most
pieces repeat, so only a small fraction reaches the encoder. Token ids are packed as little-endian
unsigned 32-bit integers; read them with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from itertools import batched, chain, islice
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripledger.llm import batches

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 64 * 1024**2

_CACHE_ENTRY_OVERHEAD_BYTES = 128
_PIECES_PER_BATCH = 16_384
_WORDS_PER_CALL = 32
_LETTER = batches.byte_lookup_table(ascii_letters.encode())
_PUNCTUATION = batches.byte_lookup_table(b'.,;:!?)"#$%&*')
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE = batches.byte_lookup_table(b"\x80\x81\x9a\xa0\xc2")
_PROBE_TEXT = (
    "It's one of the  best,\n in a  way: 12 345 (Café). a;b! c?d\" e#f$g%h&i* \t"
)

PieceEncoder = Callable[[Sequence[str]], list[bytes]]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a file, with truncation and padding disabled.

    Raises ValueError if its tokens cross piece boundaries on a probe text of edge cases.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_text = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    encode = partial(_encode_each, tokenizer)
    probe = [_PROBE_TEXT + added_text]
    if CachedEncoder(encode)(pa.array(probe)).to_pylist() != encode(probe):
        raise ValueError(f"{path} does not split texts into words before encoding them")
    return tokenizer


def make_library_encoder(tokenizer: Tokenizer) -> PieceEncoder:
    """Create a piece encoder backed by the ``tokenizers`` library.

    The per-call overhead is about the cost of encoding one word. When tokens map exactly to the
    input bytes, words are therefore batched per call and the output is split by token byte length.
    """
    is_byte_level = (
        isinstance(tokenizer.pre_tokenizer, ByteLevel) and tokenizer.normalizer is None
    )
    if (
        not is_byte_level
        or tokenizer.decode(_encode_text(tokenizer, _PROBE_TEXT)) != _PROBE_TEXT
    ):
        return partial(_encode_each, tokenizer)
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    added_tokens = tokenizer.get_added_tokens_decoder()
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    token_lengths = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )

    def encode(pieces: Sequence[str]) -> list[bytes]:
        is_word = [piece[:1] == " " and not piece[-1].isspace() for piece in pieces]
        words = [piece for piece, flag in zip(pieces, is_word) if flag]
        id_lists = (
            _encode_text(tokenizer, "".join(b)) for b in batched(words, _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int64)
        token_ends = batches.lengths_to_offsets(token_lengths[ids])
        _, word_ends = batches.to_flat_bytes(pa.array(words, pa.large_string()))
        if token_ends[-1] != word_ends[-1]:
            return _encode_each(tokenizer, pieces)
        encoded = iter(
            pack_token_ids(ids, np.searchsorted(token_ends, word_ends)).to_numpy(False)
        )
        others = iter(
            _encode_each(tokenizer, [p for p, flag in zip(pieces, is_word) if not flag])
        )
        return [next(encoded if flag else others) for flag in is_word]

    return encode


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    return batches.from_flat_bytes(
        ids.astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    ).cast(pa.binary())


def unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_token_ids`` into ids and offsets, treating nulls as empty."""
    data, offsets = batches.to_flat_bytes(packed)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


class CachedEncoder:
    """Encodes texts as packed token ids, caching up to ``CACHE_BYTES`` of encoded pieces."""

    def __init__(self, encode: PieceEncoder) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._bytes > CACHE_BYTES:
            # Evict the newest half of the cache, since frequent pieces tend to be seen first.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._bytes = _estimate_cache_bytes(self._known, self._known.values())
        data, offsets = batches.to_flat_bytes(texts)
        boundaries = _find_piece_boundaries(data, offsets)
        dict_array = batches.from_flat_bytes(data, boundaries).dictionary_encode()
        pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(self._known.get, pieces)), object)
        is_cache_miss = np.equal(ids, None)
        if uncached := pieces[is_cache_miss].tolist():
            chunks = batched(
                (p.decode(errors="replace") for p in uncached), _PIECES_PER_BATCH
            )
            encoded = [packed for chunk in chunks for packed in self._encode(chunk)]
            ids[is_cache_miss] = np.array(encoded, object)
            self._known.update(zip(uncached, encoded))
            self._bytes += _estimate_cache_bytes(uncached, encoded)
        ordered_ids = pa.array(ids, pa.large_binary()).take(dict_array.indices)
        return batches.concat_groups(ordered_ids, np.searchsorted(boundaries, offsets))


def _estimate_cache_bytes(pieces: Collection[bytes], ids: Iterable[bytes]) -> int:
    return _CACHE_ENTRY_OVERHEAD_BYTES * len(pieces) + sum(map(len, chain(pieces, ids)))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_each(tokenizer: Tokenizer, pieces: Sequence[str]) -> list[bytes]:
    return [
        np.array(_encode_text(tokenizer, piece), TOKEN_ID_DTYPE).tobytes()
        for piece in pieces
    ]


def _find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries, spaces after non-whitespace, punctuation after letters."""
    is_split = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:] < ord("A")) + 1
    byte = data[candidates]
    prev = data[candidates - 1]
    after_space = (prev <= 0x20) | ((prev >= 0x80) & _WIDE_SPACE[data[candidates - 2]])
    is_split[candidates] = np.where(
        byte == 0x20, ~after_space, _PUNCTUATION[byte] & _LETTER[prev]
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)
