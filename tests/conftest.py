import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from stationframe.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLE_NAMES = ["stations", "region_stations", "temperature_readings", "precipitation_readings",
               "reading_lines", "forecast_requests", "forecast_request_inbox"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return DATA_DIR


def duck_connection(folder):
    import duckdb
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
