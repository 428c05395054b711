"""Tests that compare the exact (non-approximate) plans with equivalent DuckDB queries."""

import duckdb
import pytest

from postroom.llm import plans, sql
from tests.rows import assert_same_rows, to_tuples

STATEMENTS = {
    plans.repeated_byte_removal: sql.REPEATED_BYTE_REMOVAL,
    plans.repeated_word_removal: sql.REPEATED_WORD_REMOVAL,
    plans.similar_document_components: sql.SIMILAR_DOCUMENT_COMPONENTS,
    plans.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("plan", STATEMENTS)
def test_plan_matches_duckdb_on_sample_data(spark, data_root, plan):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(STATEMENTS[plan]).to_arrow_table()
    actual_df = plan(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, to_tuples(expected))
