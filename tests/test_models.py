"""Tests for the ML models, including accuracy against baselines on holdout data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from specworth import COMPONENTS, SALES_COLUMNS
from specworth.models.holdout import (
    PRICE_MODEL,
    evaluate_price_model,
    evaluate_units_model,
)
from specworth.models.quotes import LearnedQuoteModel
from specworth.models.segments import cluster_laptop_segments
from specworth.plans.estimates import estimate_prices
from specworth.sources.tables import read_sales
from tests.comparison import assert_rows_equal
from tests.samples import make_sale, make_sales_df


def median_relative_error(predicted, actual) -> float:
    return float((abs(predicted - actual) / actual).median())


def test_price_model_beats_median_baseline(spark, data_dir):
    sales_df = read_sales(spark, data_dir)
    result = evaluate_price_model(sales_df, 2025)
    holdout_rows = sales_df.where("year = 2025 AND price > 0").collect()
    assert_rows_equal(result.predictions.select(*SALES_COLUMNS), holdout_rows)

    holdout_pdf = result.predictions.toPandas()
    median_price = sales_df.where("year < 2025 AND price > 0").toPandas().price.median()
    error = median_relative_error(holdout_pdf.predicted_price, holdout_pdf.price)
    baseline_error = median_relative_error(median_price, holdout_pdf.price)
    assert error <= 0.4 * baseline_error
    assert result[1:] == pytest.approx((error, baseline_error), rel=0.02)


def test_units_model_beats_mean_baseline(spark, data_dir):
    sales_df = read_sales(spark, data_dir)
    result = evaluate_units_model(sales_df, 2025)

    holdout_pdf = result.predictions.toPandas()
    train_pdf = sales_df.where("year < 2025 AND price > 0 AND sales >= 0").toPandas()
    log_actual = np.log1p(holdout_pdf.sales)
    error = math.sqrt(
        ((np.log1p(holdout_pdf.predicted_sales) - log_actual) ** 2).mean()
    )
    baseline_error = math.sqrt(
        ((np.log1p(train_pdf.sales).mean() - log_actual) ** 2).mean()
    )
    assert error <= 0.85 * baseline_error
    assert result[1:] == pytest.approx((error, baseline_error))
    assert (holdout_pdf.predicted_sales >= 0).all()
    metadata = result.predictions.schema["predicted_sales"].metadata
    assert metadata == {
        "holdout_error": result.error,
        "baseline_error": result.baseline_error,
    }


def test_empty_holdout_has_no_predictions_or_metrics(shop):
    result = evaluate_price_model(shop, 2030)
    assert (result.predictions.count(), result.error, result.baseline_error) == (
        0,
        None,
        None,
    )


def test_holdout_prices_do_not_leak_into_predictions(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    inflated_df = sales_df.withColumn(
        "price", expr("IF(year >= 2025, price * 7, price)")
    )
    before_df, after_df = (
        evaluate_price_model(df, 2025).predictions for df in (sales_df, inflated_df)
    )
    assert_rows_equal(after_df.drop("price"), before_df.drop("price").collect())


def test_holdout_units_do_not_leak_into_predictions(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    inflated_df = sales_df.withColumn(
        "sales", expr("IF(year >= 2025, sales * 7, sales)")
    )
    before_df, after_df = (
        evaluate_units_model(df, 2025).predictions for df in (sales_df, inflated_df)
    )
    assert_rows_equal(after_df.drop("sales"), before_df.drop("sales").collect())


def test_rare_brand_and_model_affect_predictions_with_large_vocabulary(spark):
    common_rows = [
        make_sale(company=f"maker{n}", type_name=f"model{n}") for n in range(3000)
    ]
    rare_rows = [
        make_sale(company="Rare", price=400_000),
        make_sale(type_name="Seldom", price=5000),
    ]
    replicate_expr = expr("explode(sequence(1, IF(price = 50000, 12, 10)))")
    model = PRICE_MODEL.fit(
        make_sales_df(spark, common_rows + rare_rows).select("*", replicate_expr)
    )
    input_df = make_sales_df(
        spark, [common_rows[0], common_rows[0] | {"company": "Rare"}, *rare_rows[1:]]
    )
    base_price, rare_brand_price, rare_model_price = (
        row[-1] for row in PRICE_MODEL.predict(model, input_df).collect()
    )
    assert rare_brand_price > 1.2 * base_price and rare_model_price < 0.8 * base_price


def test_predictions_stay_within_training_price_range(spark, shop):
    edge_cases = [
        {"year": 2**31 - 1},
        {"year": -5},
        make_sale(cpu="never seen " * 500),
        make_sale(company=""),
    ]
    predictions = PRICE_MODEL.predict(
        PRICE_MODEL.fit(shop), make_sales_df(spark, edge_cases)
    ).collect()
    assert len(predictions) == len(edge_cases)
    assert all(15000 <= round(row.predicted_price) <= 120000 for row in predictions)


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    single_row_df = make_sales_df(spark, [make_sale()])
    assert PRICE_MODEL.predict(PRICE_MODEL.fit(single_row_df), single_row_df).first()[
        -1
    ] == pytest.approx(50000)
    with pytest.raises(ValueError, match="no rows"):
        PRICE_MODEL.fit(single_row_df.limit(0))


def test_stored_model_beats_fixed_shares_on_market_prices(
    spark, larger_data_dir, tmp_path
):
    sales_df = read_sales(spark, larger_data_dir)
    LearnedQuoteModel(spark, str(tmp_path)).train(sales_df)
    requests_df = estimate_prices(spark, larger_data_dir)
    quotes_pdf = LearnedQuoteModel(spark, str(tmp_path)).quote(requests_df).toPandas()
    feature_cols = ["company", *COMPONENTS]
    assert quotes_pdf.predicted_price.between(0, math.inf, inclusive="neither").all()
    assert (
        quotes_pdf.groupby(feature_cols, dropna=False).predicted_price.nunique().max()
        == 1
    )

    market_prices = (
        sales_df.where("price > 0").toPandas().groupby(feature_cols).price.median()
    )
    matched_pdf = quotes_pdf.join(market_prices, on=feature_cols, how="inner")
    model_error = median_relative_error(matched_pdf.predicted_price, matched_pdf.price)
    assert model_error <= 0.7 * median_relative_error(
        matched_pdf.est_price, matched_pdf.price
    )


def test_segments_recover_synthetic_clusters(spark):
    profiles = {
        "Budget": (15_000, "11.6", "2GB", "1.1kg"),
        "Office": (50_000, "14", "8GB", "1.8kg"),
        "Gamer": (160_000, "17.3", "32GB", "3.4kg"),
    }
    rows = [
        make_sale(
            company=company,
            price=price * percent // 100,
            inches=inches,
            ram=ram,
            weight=weight,
        )
        for company, (price, inches, ram, weight) in profiles.items()
        for percent in range(85, 115)
    ]
    segments_df = cluster_laptop_segments(make_sales_df(spark, rows), segments=3)
    assert_rows_equal(
        segments_df.select(
            "segment", "company", "row_count", "unit_share", "typical_ram_gb"
        ),
        [
            (1, "Budget", 30, 1.0, 2.0),
            (2, "Office", 30, 1.0, 8.0),
            (3, "Gamer", 30, 1.0, 32.0),
        ],
    )


def test_segments_cover_all_rows_regardless_of_partitioning(spark, odd_dir):
    sales_df = read_sales(spark, odd_dir)
    segments_df = cluster_laptop_segments(sales_df)
    assert_rows_equal(
        segments_df.selectExpr("sum(row_count)", "sum(total_sales)", "sum(revenue)"),
        sales_df.selectExpr("count(*)", "sum(sales)", "sum(price * sales)").collect(),
    )
    assert_rows_equal(
        cluster_laptop_segments(sales_df.repartition(5)), segments_df.collect()
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_segment_count_is_capped_at_distinct_laptop_count(spark, kinds):
    sales_df = make_sales_df(
        spark, [make_sale(price=10**exponent) for exponent in range(kinds)] * 2
    )
    segments_df = cluster_laptop_segments(sales_df).select("segment", "row_count")
    assert_rows_equal(
        segments_df, [(segment_id, 2) for segment_id in range(1, kinds + 1)]
    )
