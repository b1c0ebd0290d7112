import os
import tempfile

import pytest

from clickwise import session


def data_dir(scale: str) -> str:
    """Folder of the input tables at a scale (``sf0.001``, ``sf0.01``, ``sf0.1``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="clickwise-tests-")
    s = session(
        "local[8]",
        spark__sql__shuffle__partitions="8",
        spark__ui__showConsoleProgress="false",
        spark__checkpoint__dir=checkpoints,
        spark__driver__memory="8g",
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(checkpoints)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
