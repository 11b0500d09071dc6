import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from fleetspark.session import local_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session("fleetspark-tests", cores=4, checkpoint_dir=work)
    s.conf.set("spark.sql.shuffle.partitions", "8")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    from oracle import data_root

    return data_root()
