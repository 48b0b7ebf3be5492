"""Test the distributed operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows
from tripmart.operators import skew, thinning
from tripmart.operators.dedup import get_latest_records, get_new_records
from tripmart.operators.numbering import with_row_number
from tripmart.operators.outliers import compute_sigma_bounds, trim_outliers_iteratively
from tripmart.operators.quantiles import quantile, rank_values
from tripmart.operators.regions import label_regions
from tripmart.operators.statistics import correlation, histogram
from tripmart.session import temporary_settings
from tripmart.sources.tables import create_small_dataframe


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable partition coalescing and auto-broadcast so small inputs run like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


def make_doubles_df(spark, values):
    return create_small_dataframe(spark, [(value,) for value in values], "x double")


def test_row_numbers_follow_sort_order_across_partitions(spark):
    values = random.Random(1).sample(range(100_000), 3000)
    numbered_df = with_row_number(
        make_doubles_df(spark, values).repartition(5), [desc("x")], "n", first=1
    )
    assert [row.x for row in numbered_df.orderBy("n").collect()] == sorted(
        values, reverse=True
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 3001))


def test_quantiles_are_exact_for_groups_spanning_partitions(spark):
    rng = random.Random(2)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(3000)] + [0.25] * 1500 + [None] * 40,
        None: [3.0, 1.0],
        "single": [7.0],
        "blank": [None],
    }
    probabilities = [0, 0.1, 0.25, 0.5, 0.95, 0.999, 1]
    rows = [(name, value) for name, values in groups.items() for value in values]
    ranked_df = rank_values(
        create_small_dataframe(spark, rows, "name string, x double"), "x", by=["name"]
    )
    non_null = {
        name: [x for x in values if x is not None] for name, values in groups.items()
    }
    assert_same_rows(
        ranked_df.groupBy("name").agg(*(quantile("x", p) for p in probabilities)),
        [
            (name, *(np.quantile(xs, probabilities) if xs else [None] * 7))
            for name, xs in non_null.items()
        ],
    )


def test_finds_heavy_hitters_regardless_of_partition_layout(spark):
    df = spark.range(400_000, numPartitions=100).selectExpr(
        """CASE WHEN id % 100 = 7 THEN -1 WHEN id < 4100 THEN -2 WHEN id % 3 = 0 THEN -3
                WHEN id % 500 = 1 THEN NULL ELSE id END AS key""",
        "IF(id % 1000 = 0, id % 2000, NULL) AS sparse",
        "id",
    )
    candidates = skew.find_heavy_hitter_candidates(df, df.columns, share=0.01)
    assert candidates == {"key": [-3, -2, -1], "sparse": [0, 1000], "id": []}


@pytest.mark.parametrize("hot", [[], [0], [-(2**63), 1, 2, 999]])
def test_salted_join_matches_unsalted_join_for_any_hot_keys(spark, hot):
    keys = [0] * 300 + [None] * 50 + [-(2**63)] * 9 + list(range(100))
    names = {key: f"member {key}" for key in (-(2**63), *range(0, 100, 2))}
    salting = skew.SaltingPlan("key", hot, lanes=16)
    joined_df = spark.sql(
        f"SELECT id, name FROM {{rows}} AS r LEFT JOIN {salting.members_sql('{members}')} AS m "
        f"ON {salting.condition_sql('r', 'id', 'm')}",
        rows=create_small_dataframe(spark, enumerate(keys), "id int, key long"),
        members=create_small_dataframe(spark, names.items(), "key long, name string"),
    )
    assert_same_rows(
        joined_df, [(row_id, names.get(key)) for row_id, key in enumerate(keys)]
    )


def test_skewed_lookup_join_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_MEMBERS", 3)
    keys = [0] * 300 + [None] * 50 + list(range(100)) * 2
    names = {key: f"member {key}" for key in range(0, 100, 2)}
    key_counts = Counter(keys)
    lookup_rows = [(key, name, key_counts[key]) for key, name in names.items()]
    joined_df = skew.skewed_lookup_join(
        create_small_dataframe(spark, enumerate(keys), "id int, key int"),
        create_small_dataframe(spark, lookup_rows, "key int, name string, weight long"),
        ["key"],
        "weight",
    )
    assert_same_rows(
        joined_df, [(key, row_id, names.get(key)) for row_id, key in enumerate(keys)]
    )


def test_get_new_records_is_null_safe_and_treats_signed_zeros_as_equal(spark):
    incoming = [(None, 5.0), (5.0, None), (-0.0, None), (None, None)]
    existing = [(None, 5.0), (0.0, None), (None, None)]
    dfs = [
        create_small_dataframe(spark, rows, "a double, b double")
        for rows in (incoming, existing)
    ]
    assert_same_rows(get_new_records(*dfs, ["a", "b"]), [(5.0, None)])


def test_get_new_records_deduplicates_and_keeps_non_key_columns(spark):
    incoming_df = create_small_dataframe(
        spark, [("old", 1), ("new", 2), (None, 3)] * 3, "note string, key int"
    )
    existing_df = create_small_dataframe(spark, [(1,), (1,), (9,)], "key int")
    assert_same_rows(
        get_new_records(incoming_df, existing_df, ["key"]), [("new", 2), (None, 3)]
    )


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    versions = [
        (1, 5, 9, "early"),
        (1, 6, 2, None),
        (1, 6, 1, "tied"),
        (2, 0, 3, "only"),
    ]
    df = create_small_dataframe(
        spark, versions * 2, "key int, time int, number int, note string"
    )
    assert_same_rows(get_latest_records(df, "key", ["time", "number"]), versions[1::2])


def flood_fill(cells: set) -> dict:
    regions = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            row, column = cell = stack.pop()
            if cell in cells and cell not in regions:
                regions[cell] = start
                stack += [
                    (row + dy, column + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
                ]
    return regions


def serpentine(extent: int) -> set:
    rows = {(row, column) for row in range(0, extent, 2) for column in range(extent)}
    return rows | {
        (row, extent - 1 if row % 4 == 1 else 0) for row in range(1, extent, 2)
    }


def speckles(extent: int) -> set:
    rng = random.Random(3)
    return {cell for cell in product(range(extent), repeat=2) if rng.random() < 0.38}


def diagonal(extent: int) -> set:
    return {(row, extent - 1 - row) for row in range(extent)} | {(0, 0)}


@pytest.mark.parametrize("shape", [serpentine, speckles, diagonal])
def test_region_labels_match_flood_fill_across_tile_boundaries(spark, shape):
    cells = shape(50)
    labelled_df = label_regions(
        create_small_dataframe(spark, cells, "row int, column int"),
        50,
        tile=4,
        growth=4,
    )
    assert_same_rows(
        labelled_df, [(*cell, *region) for cell, region in flood_fill(cells).items()]
    )


def reference_trimming(values: list[float]) -> list[tuple]:
    passes = []
    while len(values) >= 2 and len(passes) < 20:
        mean, stddev = statistics.mean(values), statistics.stdev(values)
        high_count = sum(value > mean + 3 * stddev for value in values)
        low_count = sum(value < mean - 3 * stddev for value in values)
        passes.append(
            (len(passes) + 1, len(values), mean, stddev, high_count, low_count)
        )
        if not high_count and not low_count:
            break
        values = sorted(values)[low_count : len(values) - high_count]
    return passes


@pytest.mark.parametrize(
    "values",
    [
        [float(n) for n in range(100)] + [4.0**n for n in range(4, 30)],
        [1e9 + n / 4 for n in range(200)] + [0.0, 0.0],
        [0.1] * 50 + [900.0, -900.0],
    ],
    ids=["never settles", "commonest value is an outlier", "leaves equal values"],
)
def test_outlier_trimming_matches_reference_implementation(spark, values):
    assert_same_rows(
        trim_outliers_iteratively(make_doubles_df(spark, values), "x"),
        reference_trimming(values),
    )


@pytest.mark.parametrize("values", [[], [5.0], [0.1] * 1000])
def test_no_outliers_when_variance_is_zero_or_undefined(spark, values):
    df = make_doubles_df(spark, values)
    assert compute_sigma_bounds(df, "x").outliers(df, "x").count() == 0


def test_correlation_with_constant_is_null(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id AS x",
        "-2 * id AS y",
        "IF(id = 0, NULL, id) AS gappy",
        "IF(id = 0, 5, 0.1D) AS flat",
    )
    result = df.agg(correlation("x", "y"), correlation("gappy", "flat")).first()
    assert tuple(result) == (pytest.approx(-1), None)


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0.0, 0.99, 1.0, 4.0, None], [2, 1, 0, 1]),
        ([2.0, 2.0], [2, 0, 0, 0]),
        ([None], []),
    ],
)
def test_histogram_edge_cases(spark, values, counts):
    bins_df = histogram(make_doubles_df(spark, values), "x", bins=4).orderBy("bin")
    assert [row["count"] for row in bins_df.collect()] == counts


@pytest.mark.parametrize(("words", "most"), [(1 << 21, 1010), (1, 100_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(thinning, "FILTER_WORDS", words)
    monkeypatch.setattr(thinning, "BROADCAST_KEYS", 0)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    candidates_df, unmatched_df = thinning.split_by_keys(
        df, ["id"], keys_df.select(thinning.key_hash(["id"]))
    )
    assert unmatched_df.where("id % 100 = 0").isEmpty()
    assert 100_000 - unmatched_df.count() == candidates_df.count() <= most
    assert thinning.exclude_keys(df, "id", keys_df).count() == 99_000
