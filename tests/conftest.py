import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from sparkfit.session import local_session

    session = local_session(cores="4", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # the shared folder for written tables: a fresh folder for this test run
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.conf.set("spark.sparkfit.tables.dir", str(tmp_path_factory.mktemp("tables")))
    yield session
    session.stop()
