import os

import pytest

from meeplemill.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session
from meeplemill.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.support import append_input_file


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # Keep the working directory off the workers' sys.path: they must not depend on the package.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a time zone with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("meeplemill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with broadcasting disabled and most keys treated as hot keys.

    It also disables ANSI mode and uses tiny Arrow batches, neither of which may affect results.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(ROWS_PER_TASK, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize over both sessions, for results that must not depend on the broadcast limit."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for name, rows in awkward_tables.TABLES.items():
        append_input_file(data_dir, name, rows[::2])
        append_input_file(data_dir, name, rows[1::2])
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        append_input_file(data_dir, name, [])
    return data_dir
