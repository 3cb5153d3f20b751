import os
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

import pytest

from tests import made_up
from tidemark.session import (
    BROADCAST_BYTES,
    CHECKPOINT_DIR,
    INLINE_CATEGORIES,
    WINDOW_ROWS,
    build_session,
    changed_settings,
)
from tidemark.sources.folders import Folder

# Tests run many queries on small inputs, so tune the JVM for startup time rather than peak throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("tidemark-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def large_data_plans(configure):
    """Lower the size thresholds so that small inputs use the range-partitioned windows and salted joins."""
    configure({WINDOW_ROWS: 40, BROADCAST_BYTES: 0, INLINE_CATEGORIES: 13})


@pytest.fixture
def far_time_zone(configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a data directory whose tables are all empty, except for one stored model."""
    tables = {name: [] for name in made_up.ALL_SCHEMAS} | {
        "model_terms": made_up.model(1)
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def stop_before_commit():
    """Return a context manager that injects and expects a failure between writing and committing a table's files."""

    @contextmanager
    def inject_commit_failure(table_name):
        original_move_to = Folder.move_to

        def move_or_fail(source, target):
            if f"/_incoming/{table_name}/" in target.path:
                raise RuntimeError("stopped on purpose")
            original_move_to(source, target)

        with patch.object(Folder, "move_to", move_or_fail), pytest.raises(
            Exception, match="stopped on purpose"
        ):
            yield

    return inject_commit_failure


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"
