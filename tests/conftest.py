import logging
import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from sitecat.algorithms import edit_distance, grid, joins, ordering
from sitecat.session import build_session
from sitecat.sources import storage
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Results must not depend on the session time zone, so use one far from both UTC and Madrid.
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        generate_edge_case_tables(seed=int(os.environ.get("AWKWARD_SEED", 1))),
    )


@pytest.fixture(scope="session")
def nothing(tmp_path_factory) -> str:
    """Return the path of a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("nothing"),
        dict.fromkeys(generate_edge_case_tables(seed=1), []),
    )


@pytest.fixture(scope="session")
def samples(data_root, sample, awkward) -> list[str]:
    """Return the paths of the sample, the edge-case dataset and, if present, the sample copy with extra nulls."""
    return [sample, awkward, *map(str, data_root.glob("odd"))]


@pytest.fixture(scope="session", params=range(3), ids=["usual", "awkward", "odd"])
def any_sample(request, samples) -> str:
    if request.param >= len(samples):
        pytest.skip("the test data has no odd copy")
    return samples[request.param]


@pytest.fixture
def reported(caplog):
    """Return a function that gets the most recently logged metrics for a subject."""
    caplog.set_level(logging.INFO, logger="sitecat")
    return lambda subject: [
        record.figures
        for record in caplog.records
        if getattr(record, "subject", "") == subject
    ][-1]


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def stop_at_move():
    """Return a context manager that simulates a crash just before the n-th file or directory move (zero-based)."""

    @contextmanager
    def simulate_crash(move_index: int):
        move_counter = count()
        original_move = storage.move

        def move_or_raise(*args) -> None:
            if next(move_counter) >= move_index:
                raise InterruptedError("stopped by the test")
            original_move(*args)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(storage, "move", move_or_raise)
            yield

    return simulate_crash


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Lower every size threshold so that small tables exercise the code paths for large and skewed data."""
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 7)
    monkeypatch.setattr(joins, "INLINE_ROWS", 1)
    monkeypatch.setattr(edit_distance, "CROWD", 2)
    monkeypatch.setattr(grid, "LISTED_POINTS", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
