import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def tables():
    return f"{data_root()}/sf0.001"
