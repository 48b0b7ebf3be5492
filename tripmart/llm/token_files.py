"""Store a tokenized corpus as binary shards that support random access to individual tokens.

A corpus folder holds ``shards/*.dac`` and a Parquet ``manifest`` with each shard's ``file``,
``n_documents``, ``n_tokens`` and global ``first_token`` offset. Each task attempt writes unique
file names and the manifest is committed last, so files orphaned by a lost executor are never read.

A shard consists of ``MAGIC``, the section count, the section lengths, and then the sections, all in
little-endian 64-bit words:

1. the start offset of each document within the shard, plus the end offset of the last one;
2. the non-null document ids; any remaining documents have null ids;
3. the shard's token ids by descending frequency: a token's code is its index in this section;
4. the chunk width of each code level (see ``addressable_codes``);
5. the chunks, continuation bitmap and rank directory of each level.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    explode,
    lit,
    sequence,
    xxhash64,
)

from tripmart.llm import addressable_codes as codes
from tripmart.llm.addressable_codes import WORD, Level
from tripmart.llm.arrays import Ragged
from tripmart.llm.batches import iter_run_bounds, map_batches, prepare_executors
from tripmart.llm.tables import prepare_lookup
from tripmart.llm.tokens import ID_BYTES, TokenizerConfig, with_token_offset
from tripmart.session import shuffle_partitions
from tripmart.sources.locations import Location
from tripmart.workspace import materialize

MAGIC = b"TOKDAC01"
SHARD_TOKENS = 1 << 22
DOCUMENTS_PER_BATCH = 500

WRITTEN_SHARD_SCHEMA = (
    "file string, n_documents long, n_tokens long, partition long, tokens_before long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class TokenShard:
    """A single corpus shard, as consumed by a data loader."""

    offsets: np.ndarray
    doc_ids: np.ndarray
    vocabulary: np.ndarray
    levels: list[Level]

    @classmethod
    def of(cls, documents: Sequence[tuple[int | None, bytes]]) -> "TokenShard":
        """Build a shard from (document id, token ids) pairs. Null document ids must come last."""
        ids = np.frombuffer(b"".join(row for _, row in documents), "<u4")
        counts = np.bincount(ids)
        vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.uint32)
        id_to_code[vocabulary] = np.arange(len(vocabulary))
        return cls(
            np.cumsum([0, *(len(row) // ID_BYTES for _, row in documents)]),
            np.array(
                [doc_id for doc_id, _ in documents if doc_id is not None], np.int64
            ),
            vocabulary.astype("<u4"),
            codes.encode(
                id_to_code[ids], codes.find_optimal_widths(counts[vocabulary])
            ),
        )

    @classmethod
    def open(cls, location: str) -> "TokenShard":
        """Open the shard at a URI or absolute path. Local files are memory-mapped."""
        file_system, path = _resolve_filesystem(location)
        is_local = isinstance(file_system, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            content = file.read_buffer()
        if content[: len(MAGIC)].to_pybytes() != MAGIC:
            raise ValueError(f"{location} is not a token shard")
        words = np.frombuffer(content, WORD)
        lengths, body = np.split(words[2:], [int(words[1])])
        if lengths.sum() != len(body):
            raise ValueError(f"{location} is incomplete")
        offsets, doc_ids, vocabulary, widths, *level_sections = Ragged.of_lengths(
            body, lengths
        )
        levels = [
            Level(int(width), *level_sections[3 * k : 3 * k + 3])
            for k, width in enumerate(widths)
        ]
        return cls(
            offsets.view("<i8"), doc_ids.view("<i8"), vocabulary.astype("<u4"), levels
        )

    def save(self, location: str) -> None:
        """Write the shard to a URI or absolute path."""
        widths = np.array([level.width for level in self.levels])
        sections = [self.offsets, self.doc_ids, self.vocabulary, widths]
        for level in self.levels:
            sections += [level.chunks, level.continues, level.ranks]
        file_system, path = _resolve_filesystem(location)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as file:
            file.write(MAGIC)
            for section in (np.array([len(sections), *map(len, sections)]), *sections):
                file.write(section.astype(WORD).tobytes())

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def ids_at(self, positions: Sequence[int]) -> np.ndarray:
        """Return the token ids at the given positions. The cost is independent of shard size."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"the shard has {len(self)} tokens")
        return self.vocabulary[codes.decode_at(self.levels, positions)]

    def documents(self) -> Ragged:
        """Decode the token ids of every document."""
        return Ragged(
            self.vocabulary[codes.decode(self.levels, len(self))], self.offsets
        )


def write_token_files(
    documents_df: DataFrame,
    folder: str,
    tokenization: TokenizerConfig,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize the documents and write them to a new corpus folder in ascending ``doc_id`` order.

    A shard is closed after the document that brings it to at least ``shard_tokens`` tokens. Every
    row is written as a document: null ids sort last, and duplicate ids are ordered by text hash.
    Null or empty text encodes to just the end-of-text id. Empty input produces an empty manifest.
    """
    corpus = Location(documents_df.sparkSession, folder)
    if (corpus / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    texts_df = documents_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shards, corpus.qualified, tokenization, shard_tokens
    )
    shards_df = materialize(
        map_batches(sorted_df, write_partition, WRITTEN_SHARD_SCHEMA)
    )
    with_token_offset(shards_df).write.parquet((corpus / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""
    prepare_executors(spark)
    corpus = Location(spark, folder)
    shards_df = spark.read.parquet((corpus / "manifest").path).select(
        "file", "first_token"
    )
    repartitioned_df = shards_df.repartition(shuffle_partitions(spark))
    return repartitioned_df.mapInArrow(
        partial(_read_shards, corpus.qualified), DOCUMENT_SCHEMA
    )


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return each row's global token position (``place``) and the ``token_id`` at that position.

    Only shards containing a requested position are opened, and only the requested tokens are
    decoded. Null or out-of-range positions get a null id. Duplicate positions are looked up once.
    """
    spark = positions_df.sparkSession
    prepare_executors(spark)
    corpus = Location(spark, folder)
    shard_start = col("first_token")
    shard_end = col("first_token") + col("n_tokens")
    shards_df = spark.read.parquet((corpus / "manifest").path).withColumn(
        "stretch",
        explode(
            sequence(_position_bucket(shard_start), _position_bucket(shard_end - 1))
        ),
    )
    requested_df = positions_df.select(col("place").cast("long"))
    position = col("place")
    # Each bucket ("stretch") spans about one shard, which bounds the distinct positions per task.
    shard_positions_df = (
        requested_df.distinct()
        .withColumn("stretch", _position_bucket(position))
        .repartition("stretch")
        .join(shards_df, "stretch")
        .where((shard_start <= position) & (position < shard_end))
        .select("file", "first_token", "place")
        .sortWithinPartitions("place")
    )
    tokens_df = shard_positions_df.mapInArrow(
        partial(_lookup_token_batches, corpus.qualified), "place long, token_id long"
    )
    return requested_df.join(prepare_lookup(tokens_df), "place", "left")


def _position_bucket(position: Column) -> Column:
    return call_function("div", position, lit(SHARD_TOKENS))


def _lookup_token_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_shard = lru_cache(maxsize=1)(TokenShard.open)
    for batch in batches:
        shard_offsets = batch["first_token"].to_numpy()
        positions = batch["place"].to_numpy()
        for start, end in iter_run_bounds(shard_offsets):
            shard = open_shard(f"{folder}/{batch['file'][start].as_py()}")
            ids = shard.ids_at(positions[start:end] - shard_offsets[start])
            yield pa.record_batch(
                {"place": positions[start:end], "token_id": ids.astype(np.int64)}
            )


def _write_shards(
    folder: str,
    tokenization: TokenizerConfig,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for shard_idx, documents in enumerate(
        _split_into_shards(tokenization, shard_tokens, batches)
    ):
        shard_path = f"shards/{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex}.dac"
        shard = TokenShard.of(documents)
        shard.save(f"{folder}/{shard_path}")
        yield shard_path, len(documents), len(shard), partition_id, token_offset
        token_offset += len(shard)


def _split_into_shards(
    tokenization: TokenizerConfig, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple[int | None, bytes]]]:
    documents, n_tokens = [], 0
    for batch in batches:
        encoded = tokenization.encode_all(batch["text"])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            documents.append((doc_id, ids))
            n_tokens += len(ids) // ID_BYTES
            if n_tokens >= shard_tokens:
                yield documents
                documents, n_tokens = [], 0
    if documents:
        yield documents


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = TokenShard.open(f"{folder}/{entry['file']}")
        ids = shard.documents()
        null_doc_ids = pa.nulls(len(ids) - len(shard.doc_ids), pa.int64())
        columns = {
            "doc_id": pa.concat_arrays([pa.array(shard.doc_ids), null_doc_ids]),
            "start": entry["first_token"] + ids.offsets[:-1],
            "n_tokens": ids.lengths,
            "ids": pa.array((row.tobytes() for row in ids), pa.binary()),
        }
        yield from pa.table(columns).to_batches(DOCUMENTS_PER_BATCH)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    is_uri = not location.startswith("/")
    return FileSystem.from_uri(quote(location, safe=":/@") if is_uri else location)
