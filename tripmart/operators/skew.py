"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, inline, spark_partition_id

from tripmart.functions.keys import all_not_null
from tripmart.session import shuffle_partitions

# Maximum lookup rows to broadcast. Any remaining key accounts for under 1/10,000 of the rows.
HOT_MEMBERS = 10_000

# Row share at which a key is salted, and the cap on salt buckets. Adaptive query execution
# handles the much smaller remaining skew.
HOT_KEY_SHARE = 0.005
MAX_SALT_BUCKETS = 4096

# Merge sketches across this many tasks to avoid a single-task bottleneck.
SKETCH_BUCKETS = 64


def find_heavy_hitter_candidates(
    rows: DataFrame, keys: Sequence[str], share: float
) -> dict[str, list[int]]:
    """Return up to ``4 / share`` heavy-hitter candidates per bigint column.

    Every value with at least ``share`` of the non-null rows is included. The input is scanned once
    and never shuffled: each bucket of partitions builds a frequent-items sketch and reports its
    top-k values. An unreported value has under ``share / 2`` of that bucket, so a true heavy
    hitter's reported counts add up to at least ``share / 2`` overall.
    """
    top_k = math.ceil(4 / share)
    sketches_sql = ", ".join(
        f"struct('{key}', count({key}), approx_top_k({key}, {top_k}, {3 * top_k}))"
        for key in keys
    )
    candidates = (
        rows.groupBy((spark_partition_id() % SKETCH_BUCKETS).alias("lane"))
        .agg(expr(f"array({sketches_sql})").alias("sketches"))
        .select(inline("sketches").alias("key", "lane_rows", "top"))
        .withColumn("all_rows", F.sum("lane_rows").over(Window.partitionBy("key")))
        .select("key", "all_rows", inline("top"))
        .where("item IS NOT NULL")
        .groupBy("key", "item")
        .agg((F.sum("count") / F.max("all_rows")).alias("listed_share"))
        .where(col("listed_share") >= share / 2)
        .collect()
    )
    return {
        key: sorted(row.item for row in candidates if row.key == key) for key in keys
    }


@dataclass(frozen=True)
class SaltingPlan:
    """SQL builder for a salted shuffle join on ``key`` that spreads ``hot`` values across tasks.

    Rows with a hot or null key are hashed into one of ``lanes`` salt buckets, and hot dimension
    rows are replicated to every bucket. The choice of hot values does not affect the join result.
    """

    key: str
    hot: Sequence[int]
    lanes: int

    def members_sql(self, table: str) -> str:
        """Return a subquery on ``table`` that adds the salt ``lane`` and replicates hot rows."""
        max_salt = f"IF({self._is_hot(self.key)}, {self.lanes - 1}, 0)"
        return f"(SELECT *, explode(sequence(0, {max_salt})) AS lane FROM {table})"

    def condition_sql(self, rows: str, row_id: str, members: str) -> str:
        """Return the salted join condition for the table aliases ``rows`` and ``members``."""
        join_key = f"{rows}.{self.key}"
        bucket = f"pmod(hash({rows}.{row_id}), {self.lanes})"
        salt = f"IF({join_key} IS NULL OR {self._is_hot(join_key)}, {bucket}, 0)"
        return f"{members}.{self.key} = {join_key} AND {members}.lane = {salt}"

    def _is_hot(self, key: str) -> str:
        return f"{key} IN ({', '.join(map(str, self.hot))})" if self.hot else "false"


def plan_salting(rows: DataFrame, keys: Sequence[str]) -> dict[str, SaltingPlan]:
    """Build a salting plan for each bigint key column from its current hot values in ``rows``."""
    num_buckets = min(8 * shuffle_partitions(rows.sparkSession), MAX_SALT_BUCKETS)
    candidates = find_heavy_hitter_candidates(rows, keys, HOT_KEY_SHARE)
    return {
        key: SaltingPlan(key, values, num_buckets) for key, values in candidates.items()
    }


def skewed_lookup_join(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Left join ``rows`` to the lookup table ``members``, whose ``weight`` is rows per key.

    The top ``HOT_MEMBERS`` lookup rows by weight are broadcast. Rows that match them or have a null
    key skip the shuffle; only the evenly distributed remainder is shuffled. ``members`` must be
    unique on ``keys``. Both inputs are scanned twice, so they should be materialized.
    """
    keys = list(keys)
    hot_members = members.orderBy(desc(weight), *keys).limit(HOT_MEMBERS)
    broadcast_joined = rows.join(broadcast(hot_members), keys, "left")
    needs_shuffle = col(weight).isNull() & all_not_null(keys)
    shuffle_joined = (
        broadcast_joined.where(needs_shuffle)
        .select(rows.columns)
        .join(members, keys, "left")
    )
    return (
        broadcast_joined.where(~needs_shuffle).unionByName(shuffle_joined).drop(weight)
    )
