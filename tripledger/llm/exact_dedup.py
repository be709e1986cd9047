"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Texts are split at content-defined boundaries. Chunks are deduplicated by their bytes to verify
that each 64-bit chunk id is unique; rare hash collisions are resolved by comparing the bytes. A
text's recipe is its ordered list of chunk ids, so equal recipes guarantee equal texts. Chunk bytes
are shuffled once, in small rows and after map-side deduplication; later steps shuffle only the
recipes, which are about 1% of the size.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    decode,
    explode,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tripledger.llm.columns import WHITE_SPACE, select_id_and_text, null_to_empty
from tripledger.llm.groups import (
    select_survivors,
    filter_survivors,
    row_identity_columns,
)
from tripledger.operators.lookup import broadcast_if_small
from tripledger.sources.scratch import materialize

# This encoding maps each byte to one character, so regular expressions can operate on bytes.
_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and chunk ids. They affect performance, not results.

    After ``min_bytes``, a chunk ends with the first window of ``window`` bytes whose fingerprint
    is all ones, which takes about ``2 ** window`` more bytes, or else at ``max_bytes``. The n-th
    byte of a window sets the fingerprint's n-th bit through a fixed pseudo-random table. UTF-8
    lead bytes are skipped, because an entire script may share just one or two of them.
    """

    min_bytes: int = 512
    max_bytes: int = 4096
    window: int = 8
    id_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.min_bytes <= self.max_bytes - self.window and 0 < self.window <= 32
        ):
            raise ValueError(
                "need 0 < min_bytes <= max_bytes - window, and a window of 1 to 32"
            )

    def chunks(self, text: Column) -> Column:
        """Split a text's UTF-8 bytes into chunks, represented with one character per byte."""
        anchor = r"[\xc0-\xff]?+".join(
            _byte_class_for_bit(bit) for bit in range(self.window)
        )
        max_extra_bytes = self.max_bytes - self.min_bytes
        head = f".{{1,{self.min_bytes}}}"
        gap = f".{{0,{max_extra_bytes - self.window}}}?"
        pattern = f"(?s){head}(?:{gap}{anchor}|.{{0,{max_extra_bytes}}})"
        return regexp_extract_all(
            decode(text.cast("binary"), _BYTE_CHARSET), lit(pattern), 0
        )

    def identifier(self, chunk: Column) -> Column:
        """Hash a chunk to an id, which must still be checked for collisions."""
        return shiftrightunsigned(xxhash64(chunk), 64 - self.id_bits)


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group texts that are identical after removing all ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the normalised
    text's ``text_sha256``, and ``text_hash``, which distinguishes rows that share an id. The row
    with the most characters is kept, with ties broken by smallest id. Null, empty and blank texts
    form one group. Identical rows all count towards ``group_size``, but only one can be ``kept``.
    """
    chunked_docs = _chunk_documents(docs, config).withColumns(
        {
            "text_sha256": sha2("text", 256),
            "recipe": transform("chunks", config.identifier),
        }
    )
    recipes = materialize(chunked_docs.drop("text", "chunks"))

    colliding_ids = _find_colliding_chunk_ids(_explode_chunks(docs, config), config)
    if not colliding_ids.isEmpty():
        # A few collisions are expected with billions of chunks, so re-chunk only affected texts.
        colliding_ids = broadcast_if_small(colliding_ids)
        chunks = _explode_chunks(
            _find_docs_with_chunk_ids(colliding_ids, docs, recipes), config
        )
        hashed_chunks = chunks.withColumn("identifier", config.identifier(col("chunk")))
        recipes = _resolve_chunk_collisions(
            recipes, hashed_chunks.join(colliding_ids, "identifier")
        )
    return select_survivors(recipes, "recipe", -col("n_chars")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
    )


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns."""
    return filter_survivors(docs, find_exact_duplicates(docs, config))


def _chunk_documents(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the row identity columns, the ``text`` without whitespace, and its ``chunks``."""
    texts = docs.select(
        *row_identity_columns(),
        _remove_white_space(null_to_empty("text")).alias("text"),
    )
    return texts.withColumn("chunks", config.chunks(col("text")))


def _explode_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    indexed_chunks = posexplode_outer("chunks").alias("at", "chunk")
    return _chunk_documents(docs, config).select("doc_id", "text_hash", indexed_chunks)


def _remove_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = replace(text, lit(char))
    return text


def _byte_class_for_bit(bit: int) -> str:
    """Build a regex character class of the byte values (about half) that set a fingerprint bit."""
    byte_values = (
        value for value in range(0xC0) if sha256(bytes([value])).digest()[bit] & 1
    )
    return "[" + "".join(f"\\x{value:02x}" for value in byte_values) + "]"


def _find_colliding_chunk_ids(chunks: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the ids shared by chunks with different bytes."""
    distinct_chunks = chunks.select("chunk").dropna().distinct()
    id_counts = distinct_chunks.groupBy(
        config.identifier(col("chunk")).alias("identifier")
    ).count()
    return materialize(id_counts.filter("count > 1").select("identifier"))


def _find_docs_with_chunk_ids(
    chunk_ids: DataFrame, docs: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Return the documents whose ``doc_id`` has a recipe containing any of ``chunk_ids``."""
    doc_chunks = recipes.select(
        col("doc_id").alias("id"), explode("recipe").alias("identifier")
    )
    doc_ids = materialize(
        doc_chunks.join(chunk_ids, "identifier").select("id").distinct()
    )
    return select_id_and_text(docs).join(
        broadcast_if_small(doc_ids), expr("doc_id <=> id"), "left_semi"
    )


def _resolve_chunk_collisions(
    recipes: DataFrame, colliding_chunks: DataFrame
) -> DataFrame:
    """Extend each recipe with the positions and bytes of its colliding chunks."""
    literals = (
        colliding_chunks.groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_set(struct("at", "chunk"))))
        .toDF("id", "hash", "literals")
    )
    joined = recipes.join(literals, expr("doc_id <=> id AND text_hash = hash"), "left")
    return materialize(
        joined.withColumn("recipe", struct("recipe", "literals")).drop(
            *literals.columns
        )
    )
