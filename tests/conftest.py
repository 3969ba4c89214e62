import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from mercato.session import build_session
    s = build_session("local[4]", 4)
    if not s.conf.get("spark.checkpoint.dir", None):
        import tempfile
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="mercato-test-ck-"))
    yield s


@pytest.fixture(scope="session")
def sf_small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
