"""Test every plan with an exact result against the brute-force and SQL reference implementations."""

import duckdb
import pytest

from postroom.plans.catalog import PLANS
from postroom.plans.sql import STATEMENTS, build_duckdb_sql
from tests.brute_force import EXPECTED
from tests.rows import INPUTS, assert_same_rows, to_tuples, write_tables


@pytest.mark.parametrize("name", [name for name in PLANS if name in EXPECTED])
def test_plan_matches_brute_force_on_edge_cases(name, spark, odd_tables, side_by_side):
    expected = EXPECTED[name](odd_tables)
    assert expected
    assert_same_rows(
        side_by_side(lambda name: to_tuples(PLANS[name](spark, odd_tables))), expected
    )


@pytest.mark.parametrize("name", [name for name in PLANS if name in STATEMENTS])
def test_plan_matches_duckdb_on_sample_data(name, spark, data_root, side_by_side):
    data_dir = f"{data_root}/sf0.001"
    actual = side_by_side(lambda name: PLANS[name](spark, data_dir).toArrow())
    with duckdb.connect() as conn:
        for table in INPUTS.values():
            conn.read_parquet(table.path_in(data_dir)).create_view(table.name)
        expected = conn.sql(build_duckdb_sql(name)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert_same_rows(to_tuples(actual), to_tuples(expected))


@pytest.mark.parametrize("name", PLANS)
def test_plan_returns_no_rows_for_empty_input(name, spark, tmp_path, side_by_side):
    data_dir = write_tables(tmp_path)
    assert side_by_side(lambda name: PLANS[name](spark, data_dir).collect()) == []
