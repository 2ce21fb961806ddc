import os

import pytest

from salesflow.plans.warehouse import Warehouse
from salesflow.session import build_session
from tests import awkward
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path_factory):
    """Return the path of an empty feedback directory."""
    return str(tmp_path_factory.mktemp("inbox"))


@pytest.fixture(scope="session")
def shop_extract():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_extract(spark, tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_extract(spark, tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["shop", "awkward", "empty"])
def extract(request):
    """Parametrize a test over the shop, edge-case and empty extracts."""
    return request.getfixturevalue(f"{request.param}_extract")
