"""Check that every query with a DuckDB reference query returns exactly the same rows."""

import importlib
import pkgutil

import duckdb
import pytest

from shelfgap import plans
from shelfgap.sources.tables import SCHEMAS
from tests.support.tables import to_multiset


def queries_with_sql():
    names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in names if f"{name}_sql" in names):
        module = importlib.import_module(f"shelfgap.plans.{name}")
        definitions = vars(importlib.import_module(f"shelfgap.plans.{name}_sql"))
        for query_name, query in vars(module).items():
            if getattr(query, "__module__", "") == module.__name__:
                if sql := definitions.get(query_name.upper()):
                    yield pytest.param(query, sql, id=query_name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.execute(sql).fetchall()
        expected_columns = [column[0] for column in connection.description]

    result_df = query(spark, data_dir)

    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected)
