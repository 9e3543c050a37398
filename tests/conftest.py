import threading
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from flowlens.operators.slicing import HOT_KEY_ROWS_SETTING
from flowlens.session import build_session
from flowlens.storage.tables import Store

# Spark allows four attempts per stage, so losing shuffle output three times cannot exhaust the retries.
LOSSES = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        # Tests run many short queries, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "sliced"])
def sliced(request: pytest.FixtureRequest, configure: Callable[[dict], None]) -> bool:
    """Run a test twice: with the default hot-key threshold, and with one low enough to trigger slicing."""
    if request.param == "sliced":
        configure({HOT_KEY_ROWS_SETTING: "2"})
    return request.param == "sliced"


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def losses(spark) -> Iterator[list[int]]:
    """Simulate the loss of all shuffle output every few stages, recording the latest stage id at each failure."""
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    failure_stage_ids = []
    seen_stage_ids = set()

    def inject_failures() -> None:
        while len(failure_stage_ids) < LOSSES and not stop_event.wait(0.005):
            seen_stage_ids.update(status_tracker.getActiveStageIds())
            if len(seen_stage_ids) >= 3 * (len(failure_stage_ids) + 1):
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                failure_stage_ids.append(max(seen_stage_ids))

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    yield failure_stage_ids
    stop_event.set()
    injector_thread.join()
