"""CSV exports are split between tasks unless a value holds a line break."""

import pytest

from fleetpulse.sources.feeds import ALERT_COLUMNS, TRIP_COLUMNS, read_csv_feed, union_trip_months

from tests.conftest import rows


def _export(folder, records):
    """One made-up alert export in a single file."""
    path = folder / "alerts.csv"
    lines = [",".join(ALERT_COLUMNS)]
    lines += [f'OrgA,{i},7,e{i},"{kind}","June 3, 2026, 11:00 AM",,OPEN,"",app' for i, kind in enumerate(records)]
    path.write_text("\n".join(lines) + "\n")
    return str(path)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_file_is_read_by_several_tasks(spark, tmp_path, small_splits):
    feed = read_csv_feed(spark, _export(tmp_path, ['say ""stop"", now'] * 500), ALERT_COLUMNS)
    assert feed.rdd.getNumPartitions() > 1
    found = rows(feed, "event_id", "event_type", "start_time", "severity")
    assert found == sorted((f"e{i}", 'say "stop", now', "June 3, 2026, 11:00 AM", None) for i in range(500))


def test_values_keep_their_line_breaks(spark, tmp_path, small_splits):
    feed = read_csv_feed(spark, _export(tmp_path, ["PANIC", 'first\nsecond ""line""'] * 250), ALERT_COLUMNS)
    assert rows(feed, "event_id", "event_type") == sorted(
        (f"e{i}", 'first\nsecond "line"' if i % 2 else "PANIC") for i in range(500))


def test_months_are_stacked_from_split_files(spark, tmp_path, small_splits):
    paths = {}
    for month in ("May", "june"):
        paths[month] = str(tmp_path / f"{month}.csv")
        lines = [",".join(TRIP_COLUMNS)] + [f"OrgA,HQ,CAB,,,{i}" + "," * (len(TRIP_COLUMNS) - 6) for i in range(300)]
        (tmp_path / f"{month}.csv").write_text("\n".join(lines) + "\n")
    trips = union_trip_months(spark, paths, expected=["May", "june"])
    assert trips.rdd.getNumPartitions() > len(paths)
    assert rows(trips, "source_month", "trip_id") == sorted((m, str(i)) for m in ("may", "june") for i in range(300))
