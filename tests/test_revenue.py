"""Tests for the revenue aggregations and forecasts used in investment ranking."""

import statistics
from collections import defaultdict

import pytest
from pyspark.errors import ArithmeticException
from specworth.operators import forecasts, revenue
from tests.comparison import assert_rows_equal
from tests.samples import make_df, make_sale, make_sales_df


def collect_by_company(df, column):
    return dict(df.select("company", column).collect())


def approx_currency(amounts):
    return pytest.approx(amounts, abs=0.005)


def test_revenue_mean_and_stddev_per_company(shop):
    moments_df = revenue.revenue_moments(shop)
    assert collect_by_company(moments_df, "mean_revenue") == {
        "Acme": 833340,
        "Bolt": 406250,
        "Crux": 600000,
    }
    assert collect_by_company(moments_df, "stddev_revenue") == approx_currency(
        {"Acme": 402777.58, "Bolt": 279270.81, "Crux": 0}
    )


def test_latest_revenue_uses_latest_year_per_company(shop):
    assert_rows_equal(
        revenue.latest_revenue(shop),
        [("Acme", 2022, 2000020), ("Bolt", 2021, 1195000), ("Crux", 2022, 600000)],
    )


def test_revenue_from_int32_columns_does_not_overflow(spark):
    schema = "company string, year int, price int, sales int"
    sales_df = make_df(spark, [("A", 2021, 100_000, 30_000)], schema)
    assert_rows_equal(revenue.yearly_revenue(sales_df), [("A", 2021, 3_000_000_000)])


def test_revenue_raises_on_int64_overflow(spark):
    with pytest.raises(ArithmeticException):
        revenue.yearly_revenue(
            make_sales_df(spark, [make_sale(price=2**62, sales=2)])
        ).collect()


def test_basic_forecast_uses_same_random_draw_for_all_companies(shop):
    forecast_df = forecasts.forecast_next_revenue(shop)
    assert list(collect_by_company(forecast_df, "z").values()) == pytest.approx(
        [0.306128] * 3, abs=1e-6
    )
    assert collect_by_company(forecast_df, "est_revenue") == approx_currency(
        {"Acme": 833340.15, "Bolt": 406250.15, "Crux": 600000.15}
    )


def test_gaussian_forecast_depends_on_seed_but_not_partitioning(shop):
    expected = approx_currency({"Acme": 1119726.71, "Bolt": 630754.19, "Crux": 600000})
    for sales_df in (shop, shop.repartition(5)):
        assert (
            collect_by_company(forecasts.next_revenue_gaussian(sales_df), "est_revenue")
            == expected
        )
    assert (
        collect_by_company(forecasts.next_revenue_gaussian(shop, seed=1), "est_revenue")
        != expected
    )


def reference_sigma_clip(revenues: list[int]) -> tuple:
    """Iteratively drop outliers beyond three standard deviations, using exact integer arithmetic."""
    retained, iterations = revenues, 0
    while iterations < 10:
        count, total = len(retained), sum(retained)
        scaled_variance = count * sum(value**2 for value in retained) - total**2
        inliers = [
            value
            for value in retained
            if (count * value - total) ** 2 <= 9 * scaled_variance
        ]
        if len(inliers) == count:
            break
        retained, iterations = inliers, iterations + 1
    outlier_count = len(revenues) - len(retained)
    return (
        len(retained),
        outlier_count,
        iterations,
        statistics.fmean(retained),
        statistics.pstdev(retained),
    )


def assert_clipping_matches_reference(sales_df):
    revenues = defaultdict(list)
    for row in sales_df.dropna(subset=["price", "sales"]).collect():
        revenues[row.company].append(row.price * row.sales)
    expected = {
        company: reference_sigma_clip(values) for company, values in revenues.items()
    }
    assert_rows_equal(
        forecasts.clipped_revenue_moments(sales_df),
        [(k, *v) for k, v in expected.items()],
    )
    return expected


def test_clipped_moments_match_reference(any_sales):
    assert_clipping_matches_reference(any_sales)


@pytest.mark.usefixtures("as_if_large")
def test_clipping_keeps_boundary_values_and_stops_after_ten_iterations(spark):
    # With nine equal values, a different tenth is exactly three standard deviations from the mean.
    boundary_rows = [
        make_sale(company=f"Limit {base} {offset}", price=price, sales=1)
        for base in (7, 33_331, 9_999_999_967)
        for offset in (1, -3, 70_001)
        for price in [base] * 9 + [base + offset]
    ]
    heavy_tail_rows = [
        make_sale(company="Tail", price=10**n, sales=1)
        for n in [0] * 30 + list(range(14))
    ]
    expected = assert_clipping_matches_reference(
        make_sales_df(spark, boundary_rows + heavy_tail_rows)
    )
    assert expected["Limit 7 1"][:3] == (10, 0, 0)
    assert expected["Tail"][2] == 10
