import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import support


@pytest.fixture(scope="session")
def spark():
    session = support.local_session()
    yield session


@pytest.fixture(scope="session")
def data_root():
    return support.data_root()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
