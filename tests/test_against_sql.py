"""Check that every query expressible in SQL returns the same rows as its DuckDB reference statement."""

from importlib import import_module

import pytest

from staywise.schema import TABLE_SCHEMAS
from tests import awkward
from tests.support import assert_matches_sql, append_to_table, write_deployed_model

MODULES = [
    *(
        f"plans.{name}"
        for name in ("warehouse", "business", "profiling", "preparation", "evaluation")
    ),
    *(
        "plans.explanations",
        "plans.scoring",
        "streaming.requests",
        "streaming.warehouse",
    ),
]


def _build_cases() -> list:
    cases = []
    for module_name in MODULES:
        query_module = import_module(f"staywise.{module_name}")
        sql_module = import_module(f"staywise.{module_name}_sql")
        for name, query in vars(query_module).items():
            if getattr(
                query, "__module__", None
            ) == query_module.__name__ and not name.startswith("_"):
                if hasattr(sql_module, name.upper()):
                    cases.append(
                        pytest.param(query, getattr(sql_module, name.upper()), id=name)
                    )
    return cases


CASES = _build_cases()


@pytest.fixture(scope="module")
def awkward_source(spark, small, tmp_path_factory):
    return awkward.build(tmp_path_factory.mktemp("awkward"), small)


@pytest.fixture(scope="module")
def empty_source(spark, small, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        if not name.startswith("model_"):
            append_to_table(source_dir, name, [])
    return write_deployed_model(source_dir, small)


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_sample_tables(spark, medium, query, statement):
    assert_matches_sql(query(spark, medium), statement, medium)


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_edge_case_rows_with_cluster_plans(
    spark, awkward_source, like_a_cluster, query, statement
):
    assert_matches_sql(query(spark, awkward_source), statement, awkward_source)


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_matches_sql_on_empty_tables(spark, empty_source, query, statement):
    assert_matches_sql(query(spark, empty_source), statement, empty_source)
