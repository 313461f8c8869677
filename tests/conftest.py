import os
from pathlib import Path

import pytest

from quayside.session import build_session
from quayside.sources.warehouse import Warehouse
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        # The suite's thousands of tiny jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample dataset with dirty rows appended and return its directory."""
    folder = tmp_path_factory.mktemp("awkward")
    return tables.write_tables(
        folder, tables.make_dirty_rows(), on_top_of=data_dir / "sf0.001"
    )


@pytest.fixture(scope="session")
def five_orders_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("five_orders"), tables.FIVE_ORDERS
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
