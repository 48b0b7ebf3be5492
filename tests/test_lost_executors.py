"""Tests that multi-step jobs can recompute all intermediate data after an executor is lost."""

import pytest

from tests.support import assert_same_rows
from tripmart.etl import queries as etl
from tripmart.incremental import queries as incremental
from tripmart.plans import queries as plans
from tripmart.sources import tables


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        etl.dense_location_keys,
        plans.duration_statistics,
        plans.pickup_hotspot_regions,
        incremental.corrections_upsert,
        incremental.incremental_file_ingest,
    ],
)
def test_executor_loss_before_writes_and_reads_preserves_results(
    spark, data_dirs, monkeypatch, query
):
    expected = query(spark, data_dirs["awkward"]).collect()
    original_write = tables._write

    def write_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_write(*args)

    monkeypatch.setattr(tables, "_write", write_after_executor_loss)
    result = query(spark, data_dirs["awkward"])
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result, expected)
