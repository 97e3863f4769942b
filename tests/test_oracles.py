"""Each query with a DuckDB statement returns exactly the rows DuckDB returns."""

import pytest

from memtier.plans import queries
from memtier.plans.oracles import oracle_queries
from tests.compare import diff, duck_rows, spark_rows

ORACLES = oracle_queries()

# Queries over current 1-minute points that must fail when a current point
# lacks a statistic; the odd tables hold such points.
STRICT = {"filter_time_range", "rollup_bootstrap", "rollup_catch_up", "rollup_range", "scan_metrics", "unpack_metrics"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if folder == "odd" and name in STRICT:
        pytest.skip("checked by test_missing_statistic_fails_the_job")
    got = spark_rows(getattr(queries, name)(spark, root))
    want = duck_rows(ORACLES[name], root)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)


@pytest.mark.parametrize("name", sorted(STRICT))
def test_missing_statistic_fails_the_job(spark, data_dir, name):
    with pytest.raises(Exception, match="lacks its"):
        getattr(queries, name)(spark, f"{data_dir}/odd").collect()
