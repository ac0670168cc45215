import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session():
    from sharesync.session import build_session

    return build_session("local[*]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def spark():
    yield _session()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
