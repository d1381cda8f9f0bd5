import os
import tempfile

import pytest

from paddock.session import build_session


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="paddock-tests-")
    s = build_session("local[4]", 8, app="paddock-tests",
                      extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                             "spark.sql.warehouse.dir": f"{work}/warehouse",
                             "spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_dir(), "odd")
