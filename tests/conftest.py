import os

import pytest

from comptoir.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[*]", shuffle_partitions=8, app="comptoir-tests")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(DATA_ROOT, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
