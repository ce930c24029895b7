"""Tests for shares, component costs, bundles and upgrade premiums."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from specworth import COMPONENTS, Shares
from specworth.operators import components, matched_prices
from specworth.operators.bundles import component_bundles
from specworth.sources.tables import read_sales
from tests.comparison import assert_rows_equal
from tests.samples import SAMPLE_SALES_ROWS, make_sale, make_sales_df


def test_overhead_is_unallocated_share():
    assert Shares().overhead == 15
    assert Shares.parse("cpu = 30, gpu=20") == Shares(cpu=30, gpu=20)
    assert Shares(cpu=30, gpu=20).overhead == 0


@pytest.mark.parametrize(
    "text", ["cpu=36", "cpu=-1", "cpu=2.5", "cpu", "weight=1", "overhead=5"]
)
def test_parse_rejects_invalid_shares(text):
    with pytest.raises(ValueError):
        Shares.parse(text)


def test_allocated_costs_sum_to_85_percent_of_price(shop):
    costs_df = (
        components.component_allocation(shop)
        .groupBy("price")
        .agg(F.count("*"), F.sum("cost"))
    )
    assert_rows_equal(
        costs_df, [(row["price"], 7, 0.85 * row["price"]) for row in SAMPLE_SALES_ROWS]
    )


def test_costs_are_shares_of_unweighted_mean_prices(shop):
    costs_df = components.component_costs(shop)
    assert costs_df.count() == 24
    assert_rows_equal(
        costs_df.filter("component IN ('cpu', 'op_sys')"),
        [
            ("cpu", "Celeron", 3000.0),
            ("cpu", "i5", 11250.0),
            ("cpu", "i7", 0.2 * 300001 / 3),
            ("op_sys", "Linux", 1375.0),
            ("op_sys", "Windows", 3562.5125),
            ("op_sys", "macOS", 5000.0),
        ],
    )


def test_component_values_are_compared_as_strings(spark):
    sales_df = make_sales_df(
        spark, [make_sale(inches=text) for text in ("14", "14.0", "", None)]
    )
    assert (
        components.component_costs(sales_df).filter("component = 'inches'").count() == 4
    )


def test_overhead_overall_and_by_company(shop):
    assert_rows_equal(components.overhead_cost(shop), [(10125.01875,)])
    assert_rows_equal(components.overhead_cost(shop, Shares(cpu=5)), [(20250.0375,)])
    assert_rows_equal(
        components.overhead_cost(shop, by=["company"]),
        [("Acme", 12000.05), ("Bolt", 10687.5), ("Crux", 2250.0)],
    )


def test_os_revenue_is_units_times_mean_cost(shop):
    assert_rows_equal(
        components.os_revenue(shop).select("op_sys", "est_revenue"),
        [("Linux", 60500.0), ("Windows", 149625.525), ("macOS", 55000.0)],
    )


def test_options_are_in_descending_lexicographic_order(shop):
    options_df = components.component_options(shop).filter("component = 'ram'")
    assert_rows_equal(
        options_df.drop("component"), [("8GB", 1), ("4GB", 2), ("16GB", 3)]
    )


def test_bundles_match_brute_force_with_custom_min_support(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    rows = sales_df.collect()
    counts = Counter(
        tuple(row[name] if name in bundle_cols else None for name in COMPONENTS)
        for row in rows
        for size in range(2, 8)
        for bundle_cols in combinations(
            [name for name in COMPONENTS if row[name] is not None], size
        )
    )
    assert_rows_equal(
        component_bundles(sales_df, one_in=25).select(*COMPONENTS, "row_count"),
        [
            (*bundle, count)
            for bundle, count in counts.items()
            if 25 * count >= len(rows)
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_tiled_comparison_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(matched_prices, "VALUES_PER_TILE", 4)
    prices = {f"cpu {n:02}": 1000.0 + n for n in range(30)}
    sales_df = make_sales_df(
        spark, [make_sale(cpu=cpu, price=int(price)) for cpu, price in prices.items()]
    )
    assert_rows_equal(
        matched_prices.upgrade_premiums(sales_df),
        [("cpu", a, b, 1, prices[a], prices[b]) for a, b in combinations(prices, 2)],
    )


def test_each_value_is_compared_once_with_group_mode(spark):
    offers = {
        2021: [("i5", 100), ("i5", 120), ("i3", 90), ("i7", 150)],
        2022: [("i5", 200), ("i7", 260)],
        2023: [("i7", 300), ("i7", 300), ("i5", 250), ("i9", 0), (None, 400)],
    }
    rows = [
        make_sale(year=year, cpu=cpu, price=price)
        for year in offers
        for cpu, price in offers[year]
    ]
    assert_rows_equal(
        matched_prices.premiums_over_usual(make_sales_df(spark, rows)),
        [
            ("cpu", "i5", "i3", 1, 110.0, 90.0, -20.0),
            ("cpu", "i5", "i7", 2, 155.0, 205.0, 50.0),
            ("cpu", "i7", "i5", 1, 300.0, 250.0, -50.0),
        ],
    )
