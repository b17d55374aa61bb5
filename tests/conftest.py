import datetime as dt
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from payrisk.session import build_session

    s = build_session(
        "local[4]",
        "payrisk-tests",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    s.sparkContext.setLogLevel("ERROR")
    yield s


T0 = dt.datetime(2024, 1, 15, 10, 0, tzinfo=dt.timezone.utc)


def txn(tid, amount, ttype="CARD", category="GROCERY", country="GB", ip="GB", intl=False, minute=0,
        account="ACC-1", iban=None, cp=None, seq=None, arrival_delay_s=1, ts=...):
    """One made-up feed row for tests; defaults describe an ordinary domestic card payment."""
    event = T0 + dt.timedelta(minutes=minute) if ts is ... else ts
    arrival = (event or T0) + dt.timedelta(seconds=arrival_delay_s)
    return (tid, account, iban, cp, amount, "GBP", ttype, category, country, event, "DEV-1", ip, intl, arrival,
            seq if seq is not None else minute)


@pytest.fixture
def make_feed(spark):
    from payrisk.schema import FEED_SCHEMA

    def build(rows):
        return spark.createDataFrame(rows, FEED_SCHEMA)

    return build
