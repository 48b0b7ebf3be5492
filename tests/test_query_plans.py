"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import NOON, data_folder, trip
from tripmart.etl import wide
from tripmart.etl.load import register_tables
from tripmart.etl.queries import materialize_star, build_and_register_star
from tripmart.etl.star import (
    FACT_TABLE,
    filter_star_by_dates,
    build_fact,
    read_star_from_folder,
)
from tripmart.etl.transform import write_star
from tripmart.etl.trip_ids import with_trip_ids
from tripmart.operators.dedup import get_new_records
from tripmart.plans import queries
from tripmart.quality.queries import quality_star_reconciliation
from tripmart.queries import discover_queries
from tripmart.schema import TRIP_COLUMNS
from tripmart.session import temporary_settings
from tripmart.sources.datasets import read_feed, read_lines, read_trips
from tripmart.sources.raw_csv import parse_lines

REPORTS = [
    query
    for query in discover_queries().values()
    if query.__module__ == queries.__name__
]

# Reports scan their input once, except these, which first compute statistics or identify the few
# rows that need a shuffle.
EXPECTED_SCAN_COUNTS = {
    queries.correction_impact: 4,
    queries.refund_reconciliation: 2,
    queries.revenue_outliers: 2,
    queries.distance_histogram: 2,
    queries.approx_busy_pickup_points: 2,
}

# Connected-component labelling of grid cells is the only Python UDF step, applied per map tile.
PYTHON_UDF_QUERIES = (queries.pickup_hotspot_regions,)

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="formatted") -> str:
        capsys.readouterr()
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def executed_plans(spark, explain, monkeypatch) -> list[str]:
    """Record the plan of every action the test runs, including actions inside a query."""
    plans, empty_df = [], spark.range(0)

    def record_plan(action):
        def wrapper(self, *args, **kwargs):
            plans.append(
                explain(self._df if isinstance(self, DataFrameWriter) else self)
            )
            return action(self, *args, **kwargs)

        return wrapper

    actions = (
        "collect",
        "count",
        "isEmpty",
        "checkpoint",
        "toArrow",
        "toLocalIterator",
    )
    for cls, method_names in (
        (type(empty_df), actions),
        (DataFrameWriter, ("parquet",)),
    ):
        for name in method_names:
            monkeypatch.setattr(cls, name, record_plan(getattr(cls, name)))
    return plans


def collect_plan_nodes(plan) -> list:
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in collect_plan_nodes(children.apply(i))
        ),
    ]


def get_metric_values(df, node_name: str, metric: str) -> list[int]:
    """Return a metric for each plan node matching `node_name`. Collect the DataFrame first."""
    nodes = collect_plan_nodes(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node_name in node.nodeName()
    ]


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_extra_scans_cross_joins_and_python_udfs(
    spark, data_dirs, executed_plans, query
):
    query(spark, data_dirs["sf0.001"]).collect()
    plans = "\n".join(executed_plans)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plans)
    assert query in PYTHON_UDF_QUERIES or not re.search("Python|Pandas|InArrow", plans)
    scans = re.findall(r"^Location: .*sf0\.001", plans, re.MULTILINE)
    assert 1 <= len(scans) <= EXPECTED_SCAN_COUNTS.get(query, 1)


def test_wide_view_shuffles_only_rows_with_hashed_ids(spark, data_dirs):
    database = build_and_register_star(spark, data_dirs["sf0.001"])
    id_columns = (
        "datetime_id, trip_distance_id, pickup_location_id, dropoff_location_id"
    )
    fact_df = spark.table(f"{database}.{FACT_TABLE}")
    hashed_row_count = fact_df.where(f"least({id_columns}) < 0").count()
    # Only the code lookup dimensions fit under this broadcast threshold.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "3k",
        "spark.sql.adaptive.enabled": "false",
    }
    view_df = wide.publish_wide_view(spark, database)
    with temporary_settings(spark, settings):
        assert len(view_df.collect()) == fact_df.count() > 20 * hashed_row_count
    exchanges = [
        node
        for node in collect_plan_nodes(view_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and "total_amount" in node.output().toString()
    ]
    records_written = {
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    }
    assert records_written == {hashed_row_count}


def test_reconciliation_shuffles_full_rows_only_for_edge_case_trips(spark, tmp_path):
    edge_cases = [trip(pickup_latitude=40.123456789), trip(dropoff_latitude=None)]
    data_dir = data_folder(
        tmp_path, trips=[*edge_cases, *(trip(minutes=n) for n in range(200))]
    )
    counts_df = quality_star_reconciliation(spark, data_dir)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        counts_by_column = {row[0]: row[1:] for row in counts_df.collect()}
    assert counts_by_column.pop("dropoff_longitude") == (201, 1, 0)
    assert set(counts_by_column.values()) == {(202, 0, 0)}
    records_written = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in collect_plan_nodes(counts_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and "total_amount" in node.output().toString()
    ]
    assert records_written and max(records_written) <= len(edge_cases)


def test_single_date_filter_on_wide_view_prunes_fact_table_scan(
    spark, data_dirs, tmp_path, database
):
    write_star(read_trips(spark, data_dirs["sf0.1"]), str(tmp_path))
    register_tables(spark, str(tmp_path), database)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        one_day_df = wide.filter_view_by_dates(
            wide.publish_wide_view(spark, database), NOON.date(), NOON.date()
        )
        assert one_day_df.collect()
    rows_scanned = get_metric_values(one_day_df, FACT_TABLE, "numOutputRows")
    assert 0 < max(rows_scanned) < spark.table(f"{database}.{FACT_TABLE}").count() / 5


def test_report_prunes_unused_columns(spark, data_dirs, explain):
    plan = explain(queries.tip_efficiency(spark, data_dirs["sf0.001"]))
    assert "ReadSchema: struct<payment_type:int,tip_amount:double>" in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (queries.filtered_kpis, "GreaterThanOrEqual(tpep_pickup_datetime"),
        (queries.filtered_kpis, "LessThanOrEqual(passenger_count"),
        (queries.revenue_outliers, "GreaterThan(total_amount"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dirs, explain, query, pushed):
    assert (
        pushed
        in re.search("PushedFilters.*", explain(query(spark, data_dirs["sf0.001"])))[0]
    )


def test_top_routes_applies_partial_limit_before_final_shuffle(
    spark, data_dirs, explain
):
    plan = explain(queries.top_routes(spark, data_dirs["sf0.001"]), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_build_fact_has_no_shuffle_or_join(spark, data_dirs, explain):
    fact_df = build_fact(read_trips(spark, data_dirs["sf0.001"]))
    assert not re.search("Exchange|Join", explain(fact_df))


def test_star_date_filter_is_pushed_down_to_fact_table_scan(spark, data_dirs, explain):
    star = read_star_from_folder(spark, materialize_star(spark, data_dirs["single"]))
    fact_df = filter_star_by_dates(star, NOON.date(), NOON.date())(FACT_TABLE)
    assert (
        "GreaterThanOrEqual(datetime_id"
        in re.search("PushedFilters.*", explain(fact_df))[0]
    )


def test_new_trips_are_selected_and_assigned_ids_without_join(
    spark, data_dirs, explain
):
    existing_df = read_trips(spark, data_dirs["sf0.001"])
    feed_df = read_feed(spark, data_dirs["sf0.001"])
    new_df = get_new_records(feed_df.select(*TRIP_COLUMNS), existing_df, TRIP_COLUMNS)
    plan = explain(with_trip_ids(new_df, taken=existing_df), "simple")
    # Expect two shuffles of trips, plus a small one for the maximum existing IDs.
    assert (
        "Join" not in plan and plan.count("Exchange") == 3 and plan.count("Window") == 1
    )


def test_filtering_parsed_lines_does_not_repeat_parsing(spark, data_dirs, explain):
    valid_df = parse_lines(read_lines(spark, data_dirs["sf0.001"])).where(
        "verdict = 'valid'"
    )
    assert explain(valid_df).count("regexp_replace") == 1


def test_codegen_for_widest_projections_stays_under_jit_limit(
    spark, data_dirs, explain
):
    parsed_df = parse_lines(read_lines(spark, data_dirs["sf0.001"]))
    fact_df = build_fact(read_trips(spark, data_dirs["sf0.001"]))
    for df in (fact_df, parsed_df, parsed_df.groupBy("verdict", *TRIP_COLUMNS).count()):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
