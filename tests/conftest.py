import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
local_session = __import__("lodgekit.session", fromlist=["local_session"]).local_session

TABLES = [
    "users", "hotels", "rooms", "bookings", "comments", "booking_requests", "search_log", "catalog_changes",
    "registrations", "comment_requests", "intent_responses", "booking_events",
    "account_deletions", "login_attempts", "geocodes",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session("lodgekit-tests", cores=4, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getConf().get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodgekit-tests-"))
    yield s
    s.stop()


def duck(base: str):
    import duckdb

    con = duckdb.connect()
    # A zone other than UTC checks that the DuckDB SQL pins UTC itself.
    con.execute("SET TimeZone = 'Asia/Tokyo'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con
