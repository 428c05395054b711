import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from postroom.operators.skew import BROADCAST_SETTING, TASK_ROWS_SETTING
from postroom.session import build_session
from tests import made_up
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session tuned for small inputs, with an unusual time zone to catch results that depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.default.parallelism": "2",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """Create a session that treats keys with a few dozen rows as skewed and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "20")
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_rows():
    return made_up.generate_tables(seed=1)


@pytest.fixture(scope="session")
def odd_tables(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def started_work():
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_work):
    """Provide a runner that submits ``task(name)`` for each parametrized ``name`` and returns this case's result.

    A small Spark job leaves most cores idle, so running the cases concurrently makes the suite several times faster.
    """
    pool, futures = started_work

    def run_concurrently(task):
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item.nodeid] = pool.submit(
                        task, item.callspec.params["name"]
                    )
        return futures[request.node.nodeid].result()

    return run_concurrently
