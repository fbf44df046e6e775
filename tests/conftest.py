import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest

from fleetline.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = [
    "hourly_forecast", "rider_productivity", "shift_templates", "rider_wages", "package_snapshot",
    "package_items", "status_log", "legacy_status_log",
    "package_snapshot_weekly", "status_log_weekly", "legacy_status_log_weekly",
]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="fleetline-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fleetline-case-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duck(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, sql: str, root: str):
    cols, expected = duck(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df.collect())
    want = rows_of(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
