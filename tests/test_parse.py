import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetpulse.functions import parse as P


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integer_rule(spark):
    got = _one(spark, ["1,234", "12.5", "OverHead", " 7 ", None, "", "40004314.0", "-3.5", "1e5"], P.integer)
    assert got == [1234, 13, None, 7, None, None, 40004314, -4, None]


def test_decimal_rule(spark):
    got = _one(spark, ["9.30", "1,234.5678", "x", "-2.0004", "0.0005"], lambda c: P.decimal(c, 10, 3))
    assert got == [Decimal("9.300"), Decimal("1234.568"), None, Decimal("-2.000"), Decimal("0.001")]


def test_boolean_rule(spark):
    got = _one(spark, ["T", "0", "yes", "TRUE", " false ", "N/A", None, "f", "1"], P.boolean)
    assert got == [True, False, None, True, False, None, None, False, True]


def test_dates_and_times(spark):
    assert _one(spark, ["May 1, 2026", "soon", "February 30, 2026", "Sept 1, 2026"], P.long_date) == [
        dt.date(2026, 5, 1), None, None, None]
    assert _one(spark, ["June 3, 2026, 11:00 AM", "pending", "June 3, 2026"], P.long_time) == [
        dt.datetime(2026, 6, 3, 11, 0), None, None]
    assert _one(spark, ["2026-07-09", "2026-13-01", "2026-7-9"], P.iso_date) == [dt.date(2026, 7, 9), None, None]


def test_epoch(spark):
    got = _one(spark, ["1,781,818,140", "1777881120.5", "abc", "99999999999999999"], P.epoch)
    assert got[0] == dt.datetime(2026, 6, 18, 21, 29)
    assert got[1] == dt.datetime(2026, 5, 4, 7, 52, 0, 500000)
    assert got[2] is None and got[3] is None
