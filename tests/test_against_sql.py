"""Compare every query expressible in SQL against its reference SQL, run in DuckDB."""

import importlib
import pkgutil

import pytest

from tests.support import assert_same_rows
from tomegraph import plans


def _iter_sql_statements():
    for module in pkgutil.iter_modules(plans.__path__, "tomegraph.plans."):
        if module.name.endswith("_sql") and not module.name.endswith("inputs_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, statement in vars(importlib.import_module(module.name)).items():
                if (
                    name.isupper()
                    and callable(getattr(query_module, name.lower(), None))
                    and not name.startswith("_")
                ):
                    yield pytest.param(
                        getattr(query_module, name.lower()), statement, id=name.lower()
                    )


@pytest.mark.parametrize(("query", "statement"), list(_iter_sql_statements()))
def test_query_matches_reference_sql(result, tables, statement):
    columns, rows = tables.sql(statement)
    assert result.columns == columns
    assert_same_rows(result, rows)
