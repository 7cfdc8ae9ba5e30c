"""Batch query plans stay JVM-side and never pair rows blindly."""

import os
import re

import pytest

from fleetpulse.plans import jobs

SRC = open(jobs.__file__).read()
BATCH_QUERIES = [n for n in re.findall(r"^def ([a-z_]+)\(spark, data_dir", SRC, re.M)
                 if n not in ("alert_cycle", "replace_quality_flags", "merge_notifications", "escalate_overdue",
                              "digest", "runtime_quality_scan")]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_has_no_python_or_cartesian(spark, tiny, name):
    df = getattr(jobs, name)(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize(("name", "day"), [
    ("escort_compliance", "trip_day"), ("escort_violations", "trip_day"), ("escort_compliance_trend", "trip_day"),
    ("hotspot_timeline", "trip_day"), ("attendance_correlation", "log_date"), ("lateness_timeline", "log_date"),
    ("absence_split", "log_date")])
def test_legs_are_read_for_the_period_only(spark, tiny, name, day):
    plan = getattr(jobs, name)(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and re.search(rf"\b{day}#", line)]
    assert scans and all(re.search(rf"GreaterThan(OrEqual)?\({day},", line) for line in scans), scans


@pytest.mark.parametrize("name", ["billing_leakage_by_month", "billing_contributors"])
def test_leakage_reads_no_trips(spark, tiny, name):
    """Bills know the distance of their trip, so an audit of many months leaves the trips alone."""
    files = getattr(jobs, name)(spark, tiny).inputFiles()
    assert files and not [path for path in files if "/trip/" in path]
