"""Tests for iterative and fitted analyses against in-memory reference implementations."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from specworth import COMPONENTS, DEFAULT_SHARES
from specworth.operators.calibration import (
    learned_component_shares,
    refitted_component_costs,
)
from specworth.operators.tiers import price_tiers
from tests.comparison import assert_rows_equal
from tests.samples import make_sale, make_sales_df


def collect_complete_rows(sales_df) -> pd.DataFrame:
    return (
        sales_df.where("price > 0")
        .select(*COMPONENTS, "price")
        .dropna()
        .toArrow()
        .to_pandas()
    )


def reference_backfit(sales_pdf: pd.DataFrame, sweeps: int) -> list[tuple]:
    initial_costs = {
        name: sales_pdf.groupby(name).price.mean() * getattr(DEFAULT_SHARES, name) / 100
        for name in COMPONENTS
    }
    costs = dict(initial_costs)
    for name in COMPONENTS * sweeps:
        other_costs = sum(
            sales_pdf[other].map(costs[other]) for other in COMPONENTS if other != name
        )
        costs[name] = (
            (sales_pdf.price - 0.15 * sales_pdf.price.mean() - other_costs)
            .groupby(sales_pdf[name])
            .mean()
        )
    return [
        (name, value, float(initial_costs[name][value]), cost)
        for name in COMPONENTS
        for value, cost in costs[name].items()
    ]


def test_refitted_costs_match_brute_force(any_sales):
    assert_rows_equal(
        refitted_component_costs(any_sales),
        reference_backfit(collect_complete_rows(any_sales), 5),
    )


@pytest.mark.usefixtures("as_if_large")
def test_refitted_costs_match_brute_force_without_broadcast(shop):
    assert_rows_equal(
        refitted_component_costs(shop, sweeps=2),
        reference_backfit(collect_complete_rows(shop), 2),
    )


def assert_matches_least_squares(sales_df):
    sales_pdf = collect_complete_rows(sales_df)
    group_means = np.column_stack(
        [sales_pdf.groupby(name).price.transform("mean") for name in COMPONENTS]
    )
    global_mean = sales_pdf.price.mean()
    coefficients = np.linalg.lstsq(
        group_means - global_mean, sales_pdf.price - global_mean, rcond=1e-6
    )[0]
    assert_rows_equal(
        learned_component_shares(sales_df),
        [
            *zip(COMPONENTS, coefficients.tolist()),
            ("overhead", float(1 - coefficients.sum())),
        ],
    )


def test_learned_shares_match_least_squares(any_sales):
    assert_matches_least_squares(any_sales)


def test_learned_shares_handle_collinear_components(spark):
    rows = [
        make_sale(cpu=label, gpu=label, price=price)
        for label, price in zip("aabb", (10, 20, 50, 80))
    ]
    assert_matches_least_squares(make_sales_df(spark, rows))


def reference_price_tiers(sales_df) -> list[tuple]:
    rows = sorted(sales_df.where("price > 0").collect(), key=lambda row: row.price)
    centroids = [
        Fraction(rows[-(-len(rows) * decile // 10) - 1].price)
        for decile in (1, 3, 5, 7, 9)
    ]
    for _ in range(20):
        tier_by_price = {
            price: min(
                (abs(price - centroid), tier) for tier, centroid in enumerate(centroids)
            )[1]
            for price in {row.price for row in rows}
        }
        tiers = [
            [row for row in rows if tier_by_price[row.price] == tier]
            for tier in range(5)
        ]
        centroids = [
            (
                Fraction(sum(row.price for row in members), len(members))
                if members
                else centroid
            )
            for members, centroid in zip(tiers, centroids)
        ]
    summaries = []
    for tier, (members, centroid) in enumerate(zip(tiers, centroids), 1):
        units = [row.sales for row in members if row.sales is not None]
        if members:
            stats = (members[0].price, members[-1].price, sum(units) if units else None)
            summaries.append((tier, float(centroid), len(members), *stats))
    return summaries


def test_tiers_match_brute_force(any_sales):
    assert_rows_equal(price_tiers(any_sales), reference_price_tiers(any_sales))


@pytest.mark.parametrize(
    "prices",
    [
        [5],
        [1, 2, 3, 4, 5, 6, 7, 8, 9, 10],
        [10] * 30 + [11, 12, 30],
        [1, 2] + [10] * 30,
    ],
    ids=[
        "one row",
        "ties between centres",
        "equal centres that part upward",
        "and downward",
    ],
)
def test_tiers_handle_ties_and_empty_clusters(spark, prices):
    sales_df = make_sales_df(
        spark, [make_sale(price=price, sales=None) for price in prices]
    )
    assert_rows_equal(price_tiers(sales_df), reference_price_tiers(sales_df))
