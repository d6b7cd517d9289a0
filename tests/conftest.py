import datetime as dt
import os
import tempfile

import duckdb
import pytest

from trialwise.schemas import TRIALS_SCHEMA
from trialwise.session import local_session
from trialwise.sources.tables import TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("trialwise-tests", partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialwise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{DATA_DIR}/sf0.001"


@pytest.fixture(scope="session")
def sf01():
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    """The small copy of the tables with nulls, repeats and repeated keys."""
    return f"{DATA_DIR}/odd"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="trialwise-test-")


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{root}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def trials_frame(spark, rows, year=2021):
    """Build a trials table from nine-field tuples (made-up test rows)."""
    t0 = dt.datetime(year + 1, 1, 20)
    data = [(*r, year, t0 + dt.timedelta(minutes=i)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, TRIALS_SCHEMA)
