"""The report jobs write the same tables the single analyses return, with true row counts."""

import pytest

from shoplens import queries

from .compare import assert_same_rows


@pytest.mark.parametrize("job", ["profit_chain_report", "traffic_conversion_report"])
def test_report_tables_equal_single_analyses(spark, root_sf001, tmp_path, job):
    out = str(tmp_path / job)
    counts = {r.output_name: r.row_count for r in getattr(queries, job)(spark, root_sf001, out).collect()}
    assert counts
    compared = 0
    for name, n in counts.items():
        stored = spark.read.parquet(f"{out}/{name}")
        assert stored.count() == n, name
        single = getattr(queries, name, None)
        if single is None:
            continue
        expected = single(spark, root_sf001)
        assert_same_rows(stored.select(*expected.columns), expected.toPandas())
        compared += 1
    assert compared >= 5
