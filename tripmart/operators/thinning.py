"""Bloom filter pre-filtering, to avoid shuffling a large table when few of its rows can match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

from tripmart.functions.keys import fingerprint

# Maximum number of bigint keys to broadcast directly.
BROADCAST_KEYS = 2_000_000

# Bloom filter size cap in 64-bit words, regardless of key count. Each key sets bits in one word.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 4


def key_hash(keys: Sequence[str]) -> Column:
    """Return the ``key_hash`` column that ``split_by_keys`` matches on."""
    return fingerprint(keys).alias("key_hash")


def split_by_keys(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``hashes.key_hash``.

    The hashes are broadcast as a Bloom filter, so ``rows`` is never shuffled, even with hot keys.
    The false positive rate climbs beyond about 20 million hashes, but there are no false negatives.
    """
    probed = with_key_match(rows, keys, hashes, "_matches")
    return tuple(
        probed.where(cond).select(rows.columns) for cond in ("_matches", "NOT _matches")
    )


def with_key_match(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` flagging possible matches in a Bloom filter of ``hashes``."""
    hashed = col("key_hash")
    bloom = hashes.groupBy(_word(hashed).alias("_word")).agg(
        bit_or(_bits(hashed)).alias("_bits")
    )
    probed = rows.join(
        broadcast(bloom), _word(fingerprint(keys)) == col("_word"), "left"
    )
    missing_bits = _bits(fingerprint(keys)).bitwiseAND(bitwise_not(zeroifnull("_bits")))
    return probed.select(*rows.columns, (missing_bits == 0).alias(output_col))


def exclude_keys(rows: DataFrame, key: str, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to materialized ``exclusions`` on a bigint ``key``, shuffling few rows."""
    excluded_keys = exclusions.select(key)
    if excluded_keys.count() <= BROADCAST_KEYS:
        return rows.join(broadcast(excluded_keys), key, "left_anti")
    candidates, unmatched = split_by_keys(
        rows, [key], excluded_keys.select(key_hash([key]))
    )
    return candidates.join(excluded_keys, key, "left_anti").unionByName(unmatched)


def _word(hashed: Column) -> Column:
    return shiftrightunsigned(hashed, 6 * BITS_PER_KEY) % FILTER_WORDS


def _bits(hashed: Column) -> Column:
    positions = [shiftright(hashed, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)]
    one = lit(1).cast("long")
    masks = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
