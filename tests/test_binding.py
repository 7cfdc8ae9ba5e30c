import json

import pytest

from fleetpulse.sources.binding import Binding

from tests.conftest import rows


def test_reads_renamed_table_under_logical_names(spark, tmp_path):
    spark.createDataFrame([(1, "A", 5), (2, None, 6)], "run_no long, Client string, spare int").write.parquet(
        str(tmp_path / "T_RUNS"))
    path = tmp_path / "mapping.json"
    path.write_text(json.dumps({"trip": {"table": "T_RUNS", "columns": {"id": "run_no", "org_id": "Client"}}}, indent=1))
    binding = Binding.from_file(spark, str(path))
    found = binding.read(spark, str(tmp_path), "trip")
    assert found.columns == ["id", "org_id"] and rows(found) == [(1, "A"), (2, None)]
    for entity, columns in [("Trip", None), ("trip", ["ID"])]:
        with pytest.raises(KeyError, match="known: "):
            binding.read(spark, str(tmp_path), entity, columns)


@pytest.mark.parametrize("mapping", [{}, {"trip": {"columns": {"id": "run_no"}}}])
def test_rejects_incomplete_mappings(mapping):
    with pytest.raises(ValueError):
        Binding(mapping)
