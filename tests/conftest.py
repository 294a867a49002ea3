import pytest

from tests.compare import make_session


@pytest.fixture(scope="session")
def spark():
    yield make_session()
