"""Fixtures for the shared Spark session, empty test tables and commit failure injection."""

import os
import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tenderloom import start_session
from tenderloom.session import changed_settings
from tenderloom.sources.store import Step
from tests.world import DataEnvironment


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The optimizing JIT compiler is not worth its overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def world(spark: SparkSession, tmp_path: Path) -> DataEnvironment:
    """Return a test environment with empty input tables and an empty store."""
    return DataEnvironment(spark, tmp_path)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins so that small inputs are processed like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, overrides), patch(
        "tenderloom.operators.joins.BROADCAST_LIMIT", -1
    ):
        yield


@contextmanager
def _fail_on_commit(name: str, after: int = 0, *, commits: bool) -> Iterator[None]:
    original_commit, attempts = Step.commit, count()

    def failing_commit(step: Step, **metrics: Any) -> None:
        should_fail = step.name == name and next(attempts) == after
        if commits or not should_fail:
            original_commit(step, **metrics)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Step, "commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@pytest.fixture
def stop_before_commit() -> Callable[..., AbstractContextManager]:
    """Provide a context manager that allows the named step `after` commits, then fails it between write and commit."""
    return partial(_fail_on_commit, commits=False)


@pytest.fixture
def stop_after_commit() -> Callable[..., AbstractContextManager]:
    """Provide a context manager that simulates a crash immediately after the named step commits."""
    return partial(_fail_on_commit, commits=True)
