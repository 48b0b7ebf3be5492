"""Sequence packing: concatenate documents and split them into training sequences.

The first pass tokenizes each partition and keeps a running token count. Prefix sums over the
partition totals give each document a global token offset, and the second pass splits the token
stream into fixed-size windows. Neither pass shuffles documents, and only the last window can be
partially filled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tripmart.llm.batches import prepare_executors
from tripmart.llm.tokens import (
    ID_BYTES,
    TokenizerConfig,
    serialize_ids,
    with_token_offset,
)
from tripmart.workspace import materialize

SEQUENCE_LENGTH = 4096

TOKENIZED_SCHEMA = (
    "doc_id long, partition long, tokens_before long, n_tokens long, ids binary"
)


def pack_pieces(
    documents: DataFrame,
    tokenization: TokenizerConfig,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    A piece contains ``length`` token ``ids``, beginning at ``start`` in a document of ``doc_tokens``
    tokens, and is placed at ``offset`` in ``sequence_id``. Documents are packed in input order, so
    sort or shuffle first if order matters. Every row is a document, even if its ``doc_id`` is null
    or duplicated. A null or empty text yields only the EOS token, and empty input yields no pieces.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_executors(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), "text")
    tokenized = materialize(
        texts.mapInArrow(partial(_tokenize, tokenization), TOKENIZED_SCHEMA)
    )

    doc_start = col("first_token")
    doc_end = col("first_token") + col("n_tokens")
    window_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, window_start)
    start = piece_start - doc_start
    length = least(doc_end, window_start + sequence_length) - piece_start
    window_bounds = [
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    ]
    return (
        with_token_offset(tokenized)
        .withColumn("sequence_id", explode(sequence(*window_bounds)))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
            col("n_tokens").alias("doc_tokens"),
            "sequence_id",
            (piece_start - window_start).alias("offset"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    A short sequence is right-padded with ``pad_id`` unless its length is a power of two.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    return grouped.select(
        "sequence_id",
        rpad(
            ids, (padded_length * ID_BYTES).cast("int"), lit(serialize_ids([pad_id]))
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda record: record.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    tokenization: TokenizerConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        ids = tokenization.encode_all(batch["text"])
        counts = np.array([len(row) // ID_BYTES for row in ids], np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "partition": np.full(
                    len(ids), TaskContext.get().partitionId(), np.int64
                ),
                "tokens_before": token_offset + np.cumsum(counts) - counts,
                "n_tokens": counts,
                "ids": pa.array(ids, pa.binary()),
            }
        )
        token_offset += counts.sum()
