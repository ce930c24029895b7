"""Tests that physical plans use scans, shuffles and joins that scale to large tables."""

import re

import pytest
from pyspark.sql.functions import repeat

from specworth.distributed.joins import BROADCAST_BYTES_CONF
from specworth.operators.estimator import CostModel, estimate_prices
from specworth.operators.sales import model_totals
from specworth.plans.catalog import QUERIES
from specworth.sources.tables import read_sales
from tests.comparison import get_executed_plan
from tests.samples import make_requests_df


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    "name",
    [
        "avg_price_by_resolution",
        "component_costs",
        "component_provider_revenue",
        "next_revenue_gaussian",
        "os_revenue",
        "price_elasticity",
        "yearly_revenue",
    ],
)
def test_query_uses_one_scan_one_shuffle_and_partial_aggregation(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert "partial_" in plan
    assert "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(
        model_totals(read_sales(spark, data_dir)).filter("company = 'QVX'")
    )
    assert "EqualTo(company,QVX)" in plan
    assert "ReadSchema: struct<company:string,type_name:string,sales:bigint>" in plan


@pytest.mark.parametrize(
    "name", ["estimate_prices", "estimate_prices_by_brand", "itemised_quotes"]
)
def test_pricing_does_not_shuffle_or_rescan_sales(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 0)
    assert "NestedLoop" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_large_cost_model_is_not_broadcast(spark, data_dir):
    assert "Broadcast" not in get_executed_plan(
        QUERIES["estimate_prices"](spark, data_dir)
    )


def test_only_oversized_component_uses_sort_merge_join(spark, shop, configure):
    configure(BROADCAST_BYTES_CONF, "2000")
    model = CostModel.fit(shop.withColumn("gpu", repeat("gpu", 500)))
    plan = get_executed_plan(estimate_prices(make_requests_df(spark, {}), model))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (6, 1)


@pytest.mark.parametrize(
    "name", ["top_model_per_company", "best_value_models", "comparable_configs"]
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, data_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, data_dir)),
    )


def test_best_investment_uses_one_scan_and_no_global_sort(spark, data_dir):
    plan = get_executed_plan(QUERIES["best_investment"](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_sales_stats_scans_sales_once(spark, data_dir):
    plan = get_executed_plan(QUERIES["sales_stats"](spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan
