import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardflow.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries a failed task once, to mimic a cluster."""
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        f"-Dderby.stream.error.file={temp_dir}/derby.log",
        # The tables are too small for the JVM's optimizing JIT compiler to be worth its overhead.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    session = build_session(
        "tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample datasets", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the edge-case tables from `tests.awkward` and return the dataset directory."""
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Return a runner that calls `check` concurrently for each parameter set of a test.

    Small Spark jobs leave most cores idle, so the first case runs all selected cases of the test
    in a thread pool. Each case then reports its own outcome.
    """

    def run(check) -> None:
        if request.node not in outcomes:
            cases = (
                case
                for case in request.session.items
                if case.function is request.function
            )
            with ThreadPoolExecutor(6) as pool:
                for case in cases:
                    outcomes[case] = pool.submit(check, *case.callspec.params.values())
        outcomes[request.node].result()

    return run
