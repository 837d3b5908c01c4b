import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from celltrail import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # Tests run many short jobs, so the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xms2g -Xmn512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset and DST exposes any logic that is not computed in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = start_session("celltrail-tests", "local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the school dataset at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return a temporary output path that does not exist yet."""
    return str(tmp_path / "output")
