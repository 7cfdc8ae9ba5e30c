"""Spark jobs against independent DuckDB formulations over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from fleetpulse.plans import jobs
from fleetpulse.plans.reference_sql import REFERENCE_SQL

TABLES = ["trip_feed", "rider_feed", "bill_feed", "alert_feed", "rating_feed", "metric_targets", "signal_rules",
          "gate_settings", "gate_decisions", "notices", "notice_verdicts", "change_events"]


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(t):
    return tuple((1, "") if v is None else (0, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in t)


def _same(a, b):
    """Rows equal, floats within a small tolerance (exact sums vs double sums differ in the last bits)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def _assert_rows(got, expected):
    assert len(got) == len(expected)
    bad = [(g, e) for g, e in zip(got, expected) if not _same(g, e)]
    assert not bad, bad[:3]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf_small):
    return _duck(sf_small)


def _compare(spark, con, folder, name):
    cur = con.execute(REFERENCE_SQL[name])
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    got_df = getattr(jobs, name)(spark, folder).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    _assert_rows(got, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, duck, sf_small, name):
    _compare(spark, duck, sf_small, name)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables next to the test data")
    _compare(spark, _duck(odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", ["stream_change_events", "stream_alert_feed"])
def test_stream_matches_reference(spark, duck, sf_small, name):
    from fleetpulse.plans.reference_sql import STREAM_REFERENCE_SQL
    from fleetpulse.streaming import jobs as stream_jobs
    cur = duck.execute(STREAM_REFERENCE_SQL[name])
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in getattr(stream_jobs, name)(spark, sf_small).select(*cols).collect()),
                 key=_key)
    _assert_rows(got, expected)
