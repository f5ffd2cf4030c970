import os
from pathlib import Path

import pytest

from clickloom.operators.skew import SINGLE_TASK_ROWS_CONF
from clickloom.session import build_session
from clickloom.workspace import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            # On a local disk, the default checkpoint file manager spawns a process for every rename.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            # Results must not depend on the session time zone, so use one with DST that is neither UTC nor the shop's.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def split_hot_keys(spark):
    """Force skew handling (hot key splitting and long-tail pruning) even on tiny inputs."""
    with session_settings(
        spark, {SINGLE_TASK_ROWS_CONF: "0", "spark.sql.shuffle.partitions": "5"}
    ):
        yield


@pytest.fixture(params=["keys whole", "hot keys split"])
def either_plan(request):
    if request.param == "hot keys split":
        request.getfixturevalue("split_hot_keys")
