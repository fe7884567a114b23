"""Check corpus reports that have a SQL definition against DuckDB."""

import duckdb
import pytest

from tests.support import assert_same_rows
from tillhouse.definitions import get_sql_definition
from tillhouse.llm.queries import (
    archive_round_trip,
    exact_copy_groups,
    near_duplicate_groups,
)


@pytest.mark.parametrize(
    "query", [archive_round_trip, exact_copy_groups, near_duplicate_groups]
)
def test_report_matches_sql_definition(spark, corpus, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        expected = connection.sql(get_sql_definition(query))
        result = query(spark, corpus)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
