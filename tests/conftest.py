import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from carimbo.session import build_session
from tests.support.awkward import write_edge_case_snapshot, write_empty_snapshot

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Thousands of tiny jobs run faster with only the C1 JIT compiler and larger code caches.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
        # Results must not depend on the time zone, so run the tests in a non-UTC one.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("carimbo-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[dict], None]) -> None:
    """Force small inputs to execute like large ones: many partitions, shuffle joins and many Arrow batches."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable[[str], dict]]:
    """Yield a function that submits the ``query`` of each selected test in the module against a snapshot.

    The function returns futures keyed by query. A query on small data leaves most cores idle, so running
    several concurrently saves minutes.
    """
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = dict.fromkeys(item.callspec.params["query"] for item in test_items)

    def run_query(query: Callable, data_dir: str) -> DataFrame:
        return query(spark, data_dir).checkpoint()

    with ThreadPoolExecutor(4) as pool:
        yield lambda data_dir: {
            query: pool.submit(run_query, query, data_dir) for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_snapshot(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_snapshot(
        f"{data_root}/sf0.01", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_snapshot(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_snapshot(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_SNAPSHOTS", "awkward").split(",")
)
def snapshot(
    request: pytest.FixtureRequest, data_root: str, awkward_snapshot: str
) -> str:
    """Return the path of each snapshot named in TEST_SNAPSHOTS.

    Defaults to the edge-case snapshot: regular data mixed with nulls, duplicates, hot keys and unusual strings.
    """
    return (
        awkward_snapshot
        if request.param == "awkward"
        else f"{data_root}/{request.param}"
    )
