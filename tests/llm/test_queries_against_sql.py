"""Test corpus queries against reference SQL run in DuckDB on the stored tables."""

import duckdb
import pytest

from hertzline.llm import queries, queries_sql
from hertzline.sources.dataset import table_path
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.nearest_vectors, queries_sql.NEAREST_VECTORS, id="vectors"
        ),
        pytest.param(
            queries.near_duplicate_components,
            queries_sql.NEAR_DUPLICATE_COMPONENTS,
            id="components",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(table_path(data_dir, table)).create_view(table)
    assert_same_rows(
        rows(query(spark, data_dir)), rows(conn.sql(statement).to_arrow_table())
    )
