import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimladder.operators import joins
from claimladder.session import build_session
from claimladder.sources.warehouse import Draft
from tests.books import build_edge_case_book, build_worked_example, write_book

# The tests run thousands of tiny jobs that finish too quickly to benefit from the optimising JIT compiler.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def large_spark(spark) -> Iterator[SparkSession]:
    """Yield a session that exercises the large-table code paths (shuffle joins and key salting) on small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 50)
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Return the path to the sample dataset with extra nulls, duplicate rows and duplicate keys."""
    if not (data_dir / "odd").is_dir():
        pytest.skip("The data folder has no book named odd.")
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("awkward"), build_edge_case_book(seed=1))


@pytest.fixture(scope="session")
def worked(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("worked"), build_worked_example())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def stop_at_commit(monkeypatch) -> Callable[..., None]:
    """Return a function that injects a single failure just before or after the nth subsequent commit."""
    original_commit = Draft.commit

    def inject_failure(nth: int, after: bool = False) -> None:
        call_counter = iter(range(1, 10_000))

        def commit_or_fail(draft: Draft) -> None:
            should_fail = next(call_counter) == nth
            if after or not should_fail:
                original_commit(draft)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Draft, "commit", commit_or_fail)

    return inject_failure
