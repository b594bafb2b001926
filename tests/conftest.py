import os
from pathlib import Path

import pytest

from tests.support import override_size_limits, start_session

pytest.register_assert_rewrite("tests.guarantees", "tests.query_checks")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tight_limits(spark):
    """Lower the size limits so that a few hundred rows exercise the large-table code paths."""
    with override_size_limits(spark, task_rows=30, broadcast_rows=2):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def any_limits(request):
    """Run a test once with the default limits and once with ``tight_limits``."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
