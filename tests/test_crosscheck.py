"""Check that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import CHECKED_FOLDERS
from tests.support import assert_same_table
from tripmart.crosscheck import get_expected_sql
from tripmart.queries import discover_queries
from tripmart.sources import catalog

QUERIES_WITH_EXPECTED_SQL = [
    query for query in discover_queries().values() if get_expected_sql(query)
]


@pytest.fixture(scope="module")
def sessions(spark, data_dirs):
    """Create one session per data directory, each with its own database for publishing views."""
    sessions_by_dir = {}
    for index, name in enumerate(CHECKED_FOLDERS):
        session = sessions_by_dir[data_dirs[name]] = spark.newSession()
        catalog.create_database(session, f"crosscheck_{index}")
        session.catalog.setCurrentDatabase(f"crosscheck_{index}")
    return sessions_by_dir


@pytest.fixture(scope="module", params=QUERIES_WITH_EXPECTED_SQL)
def query(request):
    return request.param


@pytest.fixture(scope="module")
def runs(query, sessions):
    """Run the query on all datasets concurrently, as each is too small to saturate the cores."""

    def run_query(data_dir: str):
        return query(sessions[data_dir], data_dir).toArrow()

    with ThreadPoolExecutor(len(sessions)) as pool:
        return {data_dir: pool.submit(run_query, data_dir) for data_dir in sessions}


def test_query_matches_expected_sql(query, runs, data_dir):
    assert_same_table(runs[data_dir].result(), get_expected_sql(query), data_dir)


def test_sessions_retain_daylight_saving_time_zone(sessions):
    time_zones = {
        session.conf.get("spark.sql.session.timeZone") for session in sessions.values()
    }
    assert time_zones == {"America/New_York"}
