from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlake.operators import joins
from orderlake.session import build_session, scoped_settings
from orderlake.sources import keyed_zone, zone
from orderlake.sources.keyed_zone import Buckets
from orderlake.sources.lake import IncrementalLake, Lake

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on tiny inputs.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jvm_options)
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the feed tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "it's a lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def incremental_lake(lake: Lake) -> IncrementalLake:
    return IncrementalLake(
        lake.spark, lake.root, lake.database, Buckets(count=4, span=1)
    )


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Spread small inputs across several shuffle partitions to simulate a large input."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture
def large_files(monkeypatch: pytest.MonkeyPatch) -> None:
    """Set the size thresholds to zero so every staged partition and change is treated as large."""
    monkeypatch.setattr(zone, "MOVE_BYTES", 0)
    monkeypatch.setattr(keyed_zone, "FOLD_BYTES", 0)


@pytest.fixture
def many_keys(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Disable broadcast joins to simulate a large set of join keys."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
