import pytest
from pyspark.sql import SparkSession

from motorbook.session import build_session
from motorbook.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import DuckDbReference, create_isolated_session, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("motorbook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request) -> SparkSession:
    """Return a session parametrized with ANSI mode enabled and disabled."""
    return create_isolated_session(spark, {"spark.sql.ansi.enabled": request.param})


@pytest.fixture(scope="session")
def stream_session(spark) -> SparkSession:
    """Return a session with few shuffle partitions, since each reopens its state stores on every stream restart."""
    return create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir) -> DuckDbReference:
    return DuckDbReference(awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
