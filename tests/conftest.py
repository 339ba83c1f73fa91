import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyspan.operators import traversal
from tallyspan.operators.blocks import BLOCK_ROWS_SETTING
from tests.odd_tables import make_edge_case_rows, make_single_row_tables, write_tables

SMALL_BLOCK_ROWS = 32


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1)
        .config("spark.python.unix.domain.socket.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Force the large-table code paths on small inputs: no broadcasts, sets split into blocks."""
    monkeypatch.setattr(traversal, "MOST_BLOCKS_PER_TASK", 2)
    spark.conf.set(BLOCK_ROWS_SETTING, str(SMALL_BLOCK_ROWS))
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def blocks_of(spark):
    """Yield a function that sets the number of rows per block for the current test."""
    yield lambda n_rows: spark.conf.set(BLOCK_ROWS_SETTING, str(n_rows))
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def all_plans_of(spark, monkeypatch, capsys):
    """Return a function that captures the plans of a DataFrame and its upstream checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    def get_plans(result_df) -> str:
        result_df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return get_plans


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), n_files=3, **make_edge_case_rows()
    )


@pytest.fixture
def blocked_dir(odd_dir, small_blocks):
    return odd_dir


@pytest.fixture(scope="session")
def single_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("single"), **make_single_row_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "blocked", "single", "empty"])
def data_dir(request):
    """Parametrize a test over every input dataset."""
    return request.getfixturevalue(f"{request.param}_dir")
