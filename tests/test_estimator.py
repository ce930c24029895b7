"""Tests for pricing configurations and comparing them with historical sales."""

import pytest
from pyspark.sql.functions import avg

from specworth import Shares
from specworth.operators import comparables, estimator, scenarios
from specworth.plans.estimates import (
    SHARE_SCENARIO_ESTIMATES_SQL,
    share_scenario_estimates,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.samples import BASE_TIMESTAMP, make_requests_df, make_sale, make_sales_df

UNSEEN_CONFIG = {
    "inches": "17.3",
    "screen_resolution": "1366x768",
    "ram": "4GB",
    "gpu": "Iris 640",
    "op_sys": "Linux",
}


@pytest.fixture(scope="module")
def model(shop):
    return estimator.CostModel.fit(shop)


def test_prices_any_combination_of_known_values(spark, model):
    requests_df = make_requests_df(
        spark, {}, UNSEEN_CONFIG, {"cpu": "i9"}, {"cpu": None}
    )
    quotes_df = estimator.estimate_prices(requests_df, model)
    assert quotes_df.columns == [*requests_df.columns, "est_price"]
    assert_rows_equal(
        quotes_df.select("request_id", "est_price"),
        [(1, 57062.63125), (2, 64750.01875), (3, None), (4, None)],
    )


@pytest.mark.parametrize(
    "shares", [Shares(), Shares(cpu=35), Shares(0, 0, 0, 0, 0, 0, 0)]
)
def test_mean_estimate_equals_mean_price_on_training_data(shop, shares):
    quotes_df = estimator.estimate_prices(shop, estimator.CostModel.fit(shop, shares))
    mean_estimate, mean_price = quotes_df.agg(avg("est_price"), avg("price")).first()
    assert mean_estimate == pytest.approx(mean_price)


def test_brand_preference_changes_only_the_overhead(spark, model):
    requests_df = make_requests_df(spark, {"company": "Bolt"}, {}, {"company": "bolt"})
    quotes_df = estimator.estimate_prices_by_brand(requests_df, model)
    assert_rows_equal(
        quotes_df.select("company", "overhead", "est_price"),
        [
            ("Bolt", 10687.5, 57625.1125),
            (None, 10125.01875, 57062.63125),
            ("bolt", None, None),
        ],
    )


def test_itemised_quote_keeps_known_costs_when_total_is_null(spark, model):
    items = estimator.itemised_quotes(
        make_requests_df(spark, {"cpu": "i9"}), model
    ).collect()
    assert len(items) == 8
    assert [row.item for row in items if row.cost is None] == ["cpu"]
    assert {row.est_price for row in items} == {None}


def test_unknown_options_count_requests_blocked_by_single_option(spark, model):
    requests_df = make_requests_df(spark, {}, {"cpu": "i9"}, {"cpu": "i9", "ram": None})
    unknown_df = estimator.unknown_options(requests_df, model)
    assert_rows_equal(
        unknown_df.drop("first_requested_at"),
        [("cpu", "i9", 2, 1), ("ram", None, 1, 0)],
    )
    assert set(unknown_df.toArrow()["first_requested_at"].to_pylist()) == {
        BASE_TIMESTAMP
    }


def test_all_scenarios_are_evaluated_across_multiple_passes(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(scenarios, "SCENARIOS_PER_PASS", 5)
    estimates_df = share_scenario_estimates(spark, data_dir)
    assert_matches_sql(estimates_df, SHARE_SCENARIO_ESTIMATES_SQL, data_dir)


def test_market_prices_respect_the_preferred_brand(spark):
    sales_df = make_sales_df(
        spark,
        [make_sale(price=100), make_sale(price=300, company=None), make_sale(price=0)],
    )
    requests_df = make_requests_df(spark, {}, {"company": "Acme"}, {"company": "Bolt"})
    matches_df = comparables.config_market_prices(requests_df, sales_df)
    assert_rows_equal(
        matches_df.select("request_id", "matched_rows", "mean_price"),
        [(1, 2, 200.0), (2, 1, 100.0), (3, 0, None)],
    )


def test_comparable_configs_exclude_exact_match(spark):
    units_by_cpu = {"i5": 90, "i7": 80, "i3": 70, "i9": 70, "m1": 60}
    rows = [
        *(make_sale(cpu=cpu, sales=n) for cpu, n in units_by_cpu.items()),
        make_sale(cpu="x", ram="x", sales=99),
    ]
    requests_df = make_requests_df(
        spark, {"cpu": "i5"}, {"cpu": None}, {"cpu": None, "ram": None}
    )
    comparables_df = comparables.comparable_configs(
        requests_df, make_sales_df(spark, rows)
    )
    assert_rows_equal(
        comparables_df.select("request_id", "position", "offered_value"),
        [
            (1, 1, "i7"),
            (1, 2, "i3"),
            (1, 3, "i9"),
            (2, 1, "i5"),
            (2, 2, "i7"),
            (2, 3, "i3"),
        ],
    )
