import tempfile

import pytest

from factorpanel.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ansi.enabled": "true",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fp-test-ckpt-"))
    session.conf.set("spark.factorpanel.warehouse", tempfile.mkdtemp(prefix="fp-test-wh-"))
    yield session
    session.stop()
