import os
from pathlib import Path

import pytest

from chatterlake.scoring.lexicon import make_lexicon_scorer
from chatterlake.session import build_session
from chatterlake.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseInputs
from tests.building import make_input_df, write_inputs

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g",
            "spark.sql.shuffle.partitions": "8",
            # A zone with daylight saving time and a half-hour offset exposes time-zone-dependent results.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_inputs(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_inputs(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_inputs(spark, tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), EdgeCaseInputs(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_inputs(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def scorer(spark):
    terms = [{"term": "good", "weight": 2.0}, {"term": "bad", "weight": -3.0}]
    return make_lexicon_scorer(make_input_df(spark, "sentiment_lexicon", terms))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
