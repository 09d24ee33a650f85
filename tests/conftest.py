import pytest

from tastewire.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_TASK_CONF,
    ROWS_PER_TRIGGER_CONF,
    build_session,
)
from tests.compare import get_data_dir, settings
from tests.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tastewire tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            # The tests run thousands of tiny plans, so codegen and explain output dominate their runtime.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone, so all tests run in an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(spark):
    """Lower the limits so small data exercises large-scale code paths: no broadcasts, split keys, multiple triggers."""
    limits = {
        BROADCAST_BYTES_CONF: 0,
        ROWS_PER_TASK_CONF: 25,
        ROWS_PER_TRIGGER_CONF: 700,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield
