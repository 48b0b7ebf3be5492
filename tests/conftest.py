import os
import uuid

import pytest

from tests.awkward import CHECKED_FOLDERS, SYNTHETIC_FOLDERS
from tripmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class DataFolders(dict):
    """Resolve sample directories lazily, so tests on synthetic data can run without the samples."""

    def __missing__(self, name: str) -> str:
        return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map sample and synthetic dataset names to their directories."""
    dirs = DataFolders()
    for name, build_dataset in SYNTHETIC_FOLDERS.items():
        dirs[name] = build_dataset(tmp_path_factory.mktemp(name))
    return dirs


@pytest.fixture(params=CHECKED_FOLDERS)
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over typical sample data and each synthetic dataset."""
    return data_dirs[request.param]


@pytest.fixture
def database() -> str:
    """Return a unique database name."""
    return f"test_{uuid.uuid4().hex}"
