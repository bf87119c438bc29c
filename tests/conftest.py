import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from racestar.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="racestar-tests-")
    session = build_session(
        "local[8]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": warehouse, "spark.driver.memory": "8g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_cache():
    return {}


def duck_for(folder: str, cache: dict):
    """A DuckDB connection with the folder's tables registered as views."""
    if folder not in cache:
        con = duckdb.connect()
        for table in ("race_results", "country_codes", "result_feed"):
            path = os.path.join(folder, f"{table}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
        cache[folder] = con
    return cache[folder]


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int,)):
        return (2, f"{v}")
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (3, "nan")
        if f == int(f) and abs(f) < 1e15:
            return (2, f"{int(f)}")
        return (3, f"{f:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def normalize(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, duck_cols, ordered=False):
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols]
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in duck_rows]
    a, b = normalize(got), normalize(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
