import os
import tempfile

import pytest

from claimlens.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimlens-test-")
    session = local_session(cores=8, shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.sql.session.timeZone", "UTC")
    yield session
