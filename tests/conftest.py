import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from anaquel.concurrency import map_concurrently
from anaquel.session import build_session
from anaquel.sources.database import Database
from anaquel.sources.extracts import ADDITIONAL_SCHEMAS, SCHEMAS
from tests.support.datasets import Dataset, assert_same_rows
from tests.support.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--samples",
        default="sf0.01",
        help="comma-separated folders of TEST_DATA_DIR to run the jobs on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session with auto-broadcast joins disabled to simulate large tables, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture
def database(spark):
    return Database.scratch(spark)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table_schemas(data_dir):
    tables = SCHEMAS | ADDITIONAL_SCHEMAS
    return {
        table: pq.read_schema(
            data_dir / "sf0.001" / f"{table}.parquet"
        ).remove_metadata()
        for table in tables
    }


@pytest.fixture(scope="session")
def small(spark, data_dir):
    return Dataset("sf0.001", spark, data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(large_spark, table_schemas, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, table_schemas)
    return Dataset("odd rows", large_spark, folder)


@pytest.fixture(scope="session")
def empty(spark, table_schemas, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table, schema in table_schemas.items():
        pq.write_table(schema.empty_table(), folder / f"{table}.parquet")
    return Dataset("no rows", spark, folder)


@pytest.fixture(scope="session")
def run_everywhere(request, spark, data_dir, odd, empty):
    """Return a function that runs a job on the sample, edge-case and empty datasets, giving (dataset, rows) pairs."""
    samples = [
        Dataset(name, spark, data_dir / name)
        for name in request.config.getoption("--samples").split(",")
    ]

    def run(job):
        def run_on_dataset(dataset):
            return dataset, job(dataset.spark, str(dataset.folder)).collect()

        return map_concurrently(spark, run_on_dataset, [*samples, odd, empty])

    return run


@pytest.fixture(scope="session")
def check_job(run_everywhere):
    """Return a function that asserts a job's output matches `expected(dataset)` on every dataset."""

    def check(job, expected):
        for dataset, rows in run_everywhere(job):
            assert_same_rows(rows, expected(dataset), dataset.name)

    return check
