import os
import re
from itertools import takewhile

import pytest

from nearvote.session import build_session
from nearvote.settings import CONF_PREFIX

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.sql.ui.retainedExecutions": "2000",
}
UNPARTITIONED_WINDOW_PATTERN = r"windowspecdefinition\((specified|\S+ (ASC|DESC))"
UNSCALABLE_PLAN_PATTERN = f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|{UNPARTITIONED_WINDOW_PATTERN}"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def limits(spark):
    """Override size limits for one test, so that small inputs exercise the code paths for large inputs."""
    overridden_keys = []

    def set_limits(**overrides):
        for name, value in overrides.items():
            spark.conf.set(CONF_PREFIX + name, str(value))
            overridden_keys.append(CONF_PREFIX + name)

    yield set_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def scalable_plans(spark):
    """Fail if any query in the module uses a cross or nested-loop join, row-wise Python UDF or unpartitioned window."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield
    for execution in takewhile(
        lambda execution: execution.executionId() > baseline_id,
        iter_executions_newest_first(),
    ):
        match = re.search(UNSCALABLE_PLAN_PATTERN, execution.physicalPlanDescription())
        assert not match, f"{match.group()} in:\n{execution.physicalPlanDescription()}"
