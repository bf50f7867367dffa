import os
import uuid
from pathlib import Path

import pytest

from staylake.serving.database import Database
from staylake.session import build_session
from staylake.streaming import Subscription
from staylake.tables import CatalogTable, FolderTable, ensure_database
from tests.extracts import generate_edge_case_tables, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "staylake tests",
        {
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so use one where DST skips midnight.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_extract():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_extract():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def namespace(spark, tmp_path):
    """Create a catalog database whose name is also used as a schema in the serving database."""
    name = f"test_{uuid.uuid4().hex}"
    ensure_database(spark, name, str(tmp_path / "warehouse.db"))
    return name


@pytest.fixture
def named(spark, namespace):
    return lambda name, column="day_key": CatalogTable(
        spark, f"{namespace}.{name}", column
    )


@pytest.fixture
def folder(spark, tmp_path):
    return lambda name, column="day_key": FolderTable(
        spark, str(tmp_path / name), column
    )


@pytest.fixture(params=["named", "folder"])
def table(request):
    """Return an unwritten table partitioned by day, parametrized over catalog and folder tables."""
    return request.getfixturevalue(request.param)("bookings")


@pytest.fixture
def source(named):
    return named("source", None)


@pytest.fixture
def subscription(source, tmp_path):
    return Subscription(source, str(tmp_path / "checkpoint"))


@pytest.fixture(scope="session")
def database(spark, tmp_path_factory):
    return Database.embedded(spark, str(tmp_path_factory.mktemp("serving") / "db"))
