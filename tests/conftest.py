"""Shared fixtures: a local SparkSession for all tests and factories for test data."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cotravel.folders import write_marker
from cotravel.scratch import scratch_scope
from cotravel.session import build_session
from cotravel.sources import batches
from cotravel.sources.tables import SIGHTING_SCHEMA
from tests.samples import make_arrow_table

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def session(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "8",
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with build_session("cotravel tests", spark_conf) as spark:
        spark.sparkContext.setLogLevel("ERROR")
        yield spark


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Create a DataFrame from tuples. The default schema is ``(car_id, road_id, ts)``."""

    def create_df(rows: Iterable[tuple], schema: str = SIGHTING_SCHEMA) -> DataFrame:
        return spark.createDataFrame(make_arrow_table(rows, schema))

    return create_df


@pytest.fixture
def text_file(tmp_path: Path) -> Callable[..., str]:
    """Write lines to a temporary file and return its path. Tuples are joined with commas."""

    def write_file(
        lines: Iterable[str | tuple], name: str = "input.csv", end: str = "\n"
    ) -> str:
        texts = (
            line if isinstance(line, str) else ",".join(map(str, line))
            for line in lines
        )
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes("".join(text + end for text in texts).encode())
        return str(path)

    return write_file


@pytest.fixture
def setting(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], None]:
    """Override a Spark config value for the duration of the test."""

    def override_conf(key: str, value: str) -> None:
        previous_value = spark.conf.get(key)
        request.addfinalizer(lambda: spark.conf.set(key, previous_value))
        spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Inject a one-time failure between writing a batch's rows and writing the given marker."""

    def inject_failure(marker_suffix: str) -> None:
        def write_marker_or_fail(
            spark: SparkSession, path: str, metadata: dict
        ) -> None:
            if path.endswith(marker_suffix):
                monkeypatch.setattr(batches, "write_marker", write_marker)
                raise InterruptedError("stopped by the test")
            write_marker(spark, path, metadata)

        monkeypatch.setattr(batches, "write_marker", write_marker_or_fail)

    return inject_failure
