import os
from pathlib import Path

import pytest

from sparkbi.session import build_session
from tests.support import CallRecorder, DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Mount the local disk under a Hadoop-only URI scheme.
        "spark.hadoop.fs.viewfs.mounttable.mounted.link./scratch": tmp_path_factory.getbasetemp().as_uri(),
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "3000",
        # Codegen costs more than it saves on tiny inputs. The SQL statement tests re-enable it.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(tmp_path, data_root) -> DataFolder:
    return DataFolder(tmp_path / "data", data_root / "sf0.001")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "out put")


@pytest.fixture
def calls(tmp_path) -> CallRecorder:
    return CallRecorder(tmp_path / "calls.jsonl")


@pytest.fixture
def mounted(tmp_path_factory):
    """Return a function that maps a temp path to its ViewFS URI, which tasks can't access through PyArrow."""
    return (
        lambda path: f"viewfs://mounted/scratch/{Path(path).relative_to(tmp_path_factory.getbasetemp())}"
    )
