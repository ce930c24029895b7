"""Compare each catalog query that has reference SQL against the result of that SQL in DuckDB."""

from functools import partial

import pytest

from specworth.plans.catalog import QUERIES, get_reference_sql
from specworth.plans.reporting import REPORT_FIGURES_SQL, report_lines
from tests.comparison import assert_matches_sql
from tests.settings import LARGE_DATA_CONF, changed_settings
from tests.side_by_side import run_selected

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def compare(spark, folder: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, folder), get_reference_sql(name), folder)


@pytest.fixture(scope="module")
def shared_comparisons(request, spark, data_dir):
    return run_selected(request, partial(compare, spark, data_dir))


@pytest.fixture(scope="module")
def odd_comparisons(request, spark, odd_dir):
    with changed_settings(spark, LARGE_DATA_CONF):
        return run_selected(request, partial(compare, spark, odd_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_shared_tables(shared_comparisons, name):
    shared_comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcast_joins(odd_comparisons, name):
    odd_comparisons[name].result()


def test_report_figures_match_sql(spark, any_dir):
    assert_matches_sql(
        report_lines(spark, any_dir).drop("line"), REPORT_FIGURES_SQL, any_dir
    )
