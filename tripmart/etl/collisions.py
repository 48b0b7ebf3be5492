"""Resolve collisions between hashed surrogate keys, which are expected with billions of members.

When members share an id, an existing member keeps it; otherwise the lowest natural key does. The
others are remapped by rehashing until their ids are unique. Remappings are recorded only in the
dimension itself, and fact rows need a lookup only against dimensions that have remapped members.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from tripmart.etl.star import Dimension
from tripmart.functions.keys import HASHED_ID_SIGN_BIT, fingerprint
from tripmart.workspace import materialize


def has_collision(dimension: Dimension, members: DataFrame) -> bool:
    """Return whether two natural keys share an id. Only hashed (negative) ids can collide."""
    natural_key = struct(*dimension.key)
    by_hashed_id = members.where(col(dimension.id_column) < 0).groupBy(
        dimension.id_column
    )
    return (
        not by_hashed_id.agg((F.min(natural_key) != F.max(natural_key)).alias("shared"))
        .where("shared")
        .isEmpty()
    )


def find_remapped_members(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Return the members whose stored id differs from the id derived from their natural key."""
    stored_id = col(dimension.id_column)
    return members.where(
        (stored_id < 0) & (stored_id != dimension.member_id(for_nulls=True))
    )


def assign_unique_ids(
    dimension: Dimension, new_members: DataFrame, existing_members: DataFrame
) -> DataFrame:
    """Return ``new_members`` with unique ids. Their keys must not be in ``existing_members``."""
    member_id = col(dimension.id_column)
    assigned = existing_members.withColumn("moves", lit(-1))
    pending = new_members.withColumn("moves", lit(0))
    candidates = assigned.unionByName(pending).where(member_id < 0)
    rank = row_number().over(
        Window.partitionBy(member_id).orderBy("moves", *dimension.key)
    )
    for attempt in count(1):
        ranked = materialize(candidates.withColumn("loses", rank > 1))
        colliding = ranked.where("loses")
        resolved = ranked.where("NOT loses")
        if colliding.isEmpty():
            return new_members.where(member_id >= 0).union(
                resolved.where("moves >= 0").select(new_members.columns)
            )
        rehashed_id = fingerprint(dimension.key, attempt).bitwiseOR(HASHED_ID_SIGN_BIT)
        rehashed = colliding.withColumns(
            {dimension.id_column: rehashed_id, "moves": lit(attempt)}
        )
        candidates = resolved.union(rehashed)
