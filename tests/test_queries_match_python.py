"""Compare queries with Python reference implementations on edge cases: ties, null keys and year gaps."""

import hashlib
import math
from collections import Counter
from statistics import fmean, linear_regression, median, pstdev

import pytest

from specworth.plans.catalog import QUERIES
from specworth.schema import (
    OPTION_COLUMNS,
    COMPONENTS,
    NUMERIC_COLUMN_TYPES,
    SALES_COLUMNS,
)
from tests.by_hand import (
    DEFAULT_SHARE_PCTS,
    edit_distance,
    build_estimator,
    normalize_spelling,
    group_rows,
    drop_nulls,
    over,
)
from tests.comparison import assert_rows_equal
from tests.samples import make_edge_case_tables
from tests.side_by_side import run_selected


def complete(row):
    row = dict.fromkeys(SALES_COLUMNS) | row
    has_price_and_sales = row["price"] is not None and row["sales"] is not None
    return row | {
        "revenue": row["price"] * row["sales"] if has_price_and_sales else None
    }


TABLES = {
    name: list(map(complete, rows)) for name, rows in make_edge_case_tables().items()
}
SALES = TABLES["laptop_sales"]
REQUESTS = TABLES["laptop_configs"]


def safe_divide(numerator, denominator):
    return (
        numerator / denominator if denominator is not None and denominator > 0 else None
    )


def get_latest_year_revenue(rows):
    year = over(max, rows, "year")
    return year, over(
        sum, [row for row in drop_nulls(rows, "year") if row["year"] == year], "revenue"
    )


def company_scorecard():
    for company, rows in group_rows(SALES, "company").items():
        models = group_rows(drop_nulls(rows, "type_name", "sales"), "type_name")
        top_model = min(
            models,
            key=lambda name: (-over(sum, models[name], "sales"), name),
            default=None,
        )
        totals = over(sum, rows, "sales"), over(sum, rows, "revenue")
        median_sales = over(lambda units: float(median(units)), rows, "sales")
        price_range = over(min, rows, "price"), over(max, rows, "price")
        overhead = over(lambda values: 0.15 * fmean(values), rows, "price")
        yield company, len(
            rows
        ), *totals, median_sales, *price_range, overhead, top_model, *get_latest_year_revenue(
            rows
        )


def revenue_growth_and_share():
    groups = group_rows(drop_nulls(SALES, "year", "revenue"), "company", "year")
    totals = {key: over(sum, rows, "revenue") for key, rows in groups.items()}
    for (company, year), revenue in totals.items():
        market_revenues = [
            total for (_, sales_year), total in totals.items() if sales_year == year
        ]
        rank = 1 + sum(total > revenue for total in market_revenues)
        prev_revenue = totals.get((company, year - 1))
        yield company, year, revenue, safe_divide(
            revenue, sum(market_revenues)
        ), rank, prev_revenue, safe_divide(revenue, prev_revenue)


def forecast_backtest():
    for company, rows in group_rows(
        drop_nulls(SALES, "company", "year", "revenue"), "company"
    ).items():
        for year, year_rows in group_rows(rows, "year").items():
            if history := [row["revenue"] for row in rows if row["year"] < year]:
                mean, stddev, actual = (
                    fmean(history),
                    pstdev(history),
                    over(fmean, year_rows, "revenue"),
                )
                covered_count = sum(
                    abs(row["revenue"] - mean) <= 1.96 * stddev for row in year_rows
                )
                yield company, year, len(history), mean, stddev, len(
                    year_rows
                ), actual, covered_count


def revenue_trend_forecast():
    for company, rows in group_rows(
        drop_nulls(SALES, "company", "year", "revenue"), "company"
    ).items():
        totals = {
            year: over(sum, year_rows, "revenue")
            for year, year_rows in group_rows(rows, "year").items()
        }
        if len(totals) > 1:
            forecast_year = max(totals) + 1
            slope, forecast = linear_regression(
                [year - forecast_year for year in totals], [*totals.values()]
            )
            yield company, len(totals), slope, forecast_year, forecast


def iter_ranking_inputs():
    for company, rows in group_rows(drop_nulls(SALES, "company"), "company").items():
        if get_latest_year_revenue(rows)[1] is not None:
            yield company, *get_latest_year_revenue(rows), *(
                over(agg_fn, rows, "revenue") for agg_fn in (fmean, pstdev)
            )


def rank_companies(company_stats, seed):
    rows = []
    for company, year, revenue, mean, stddev in company_stats:
        digest = hashlib.md5(f"{seed}:{company}".encode()).hexdigest()
        u1, u2 = (
            (int(digest[offset : offset + 8], 16) + 0.5) / 2**32 for offset in (0, 8)
        )
        forecast = mean + stddev * math.sqrt(-2 * math.log(u1)) * math.cos(
            math.tau * u2
        )
        rows.append((company, year, revenue, forecast, forecast - revenue))
    return sorted(rows, key=lambda row: (-row[-1], row[0]))


def stream_investment_ranking():
    return [
        (*row, rank)
        for rank, row in enumerate(rank_companies(iter_ranking_inputs(), 42), 1)
    ]


def investment_pick_stability():
    company_stats = list(iter_ranking_inputs())
    rankings = [
        [row[0] for row in rank_companies(company_stats, seed)[:10]]
        for seed in range(1, 1001)
    ]
    win_counts = Counter(ranking[0] for ranking in rankings)
    top_ten_counts = Counter(sum(rankings, []))
    return [
        (company, win_counts[company], top_ten_counts[company], mean - latest_revenue)
        for company, _, latest_revenue, mean, _ in company_stats
    ]


def component_cost_trend():
    for component, share_pct in DEFAULT_SHARE_PCTS.items():
        for value, rows in group_rows(
            drop_nulls(SALES, component, "price", "year"), component
        ).items():
            prev_year = prev_cost = None
            for year, year_rows in sorted(group_rows(rows, "year").items()):
                cost = share_pct / 100 * over(fmean, year_rows, "price")
                yield component, value, year, len(
                    year_rows
                ), cost, prev_year, safe_divide(cost, prev_cost)
                prev_year, prev_cost = year, cost


def stream_component_costs():
    priced_rows = drop_nulls(SALES, "price")
    yield "overhead", None, len(priced_rows), 0.15 * over(fmean, priced_rows, "price")
    for component, share_pct in DEFAULT_SHARE_PCTS.items():
        for value, rows in group_rows(
            drop_nulls(priced_rows, component), component
        ).items():
            yield component, value, len(rows), share_pct / 100 * over(
                fmean, rows, "price"
            )


def share_scenario_estimates():
    def estimate_prices(share_pcts):
        return [
            price
            for price in map(build_estimator(SALES, share_pcts), REQUESTS)
            if price is not None
        ]

    for row in TABLES["share_scenarios"]:
        share_pcts = [row[f"{component}_pct"] for component in COMPONENTS]
        if None in share_pcts or min(share_pcts) < 0 or sum(share_pcts) > 100:
            yield row["scenario"], False, *[None] * 6
            continue
        estimates = estimate_prices(dict(zip(COMPONENTS, share_pcts)))
        changed_count = sum(
            abs(price - baseline) > 0.05 * abs(baseline)
            for price, baseline in zip(estimates, estimate_prices(DEFAULT_SHARE_PCTS))
        )
        metrics = (
            len(estimates),
            min(estimates),
            fmean(estimates),
            max(estimates),
            changed_count,
        )
        yield row["scenario"], True, 100 - sum(share_pcts), *metrics


def estimator_backtest():
    valid_rows = [row for row in drop_nulls(SALES, "year", "price") if row["price"] > 0]
    for year, rows in sorted(group_rows(valid_rows, "year").items())[1:]:
        estimate = build_estimator([row for row in valid_rows if row["year"] < year])
        pairs = [
            (estimate(row), row["price"]) for row in rows if estimate(row) is not None
        ]
        errors = [
            {"abs": abs(predicted - actual), "rel": abs(predicted / actual - 1)}
            for predicted, actual in pairs
        ]
        yield year, len(rows), len(errors), over(fmean, errors, "abs"), over(
            fmean, errors, "rel"
        )


def brand_premium():
    estimate = build_estimator(SALES)
    for company, rows in group_rows(
        drop_nulls(SALES, "price", *COMPONENTS), "company"
    ).items():
        mean_price = over(fmean, rows, "price")
        mean_estimate = fmean(map(estimate, rows))
        yield company, len(rows), mean_price, mean_estimate, safe_divide(
            mean_price, mean_estimate
        )


def best_value_models():
    estimate = build_estimator(SALES)
    complete_rows = drop_nulls(SALES, "price", "year", "type_name", *OPTION_COLUMNS)
    for year, year_rows in group_rows(
        (row for row in complete_rows if row["price"] > 0), "year"
    ).items():
        models = sorted(
            (-median(estimate(row) / row["price"] for row in rows), *model, len(rows))
            for model, rows in group_rows(year_rows, "company", "type_name").items()
            if len(rows) >= 5
        )
        for rank, (negated_ratio, *model) in enumerate(models[:10], 1):
            yield year, rank, *model, -negated_ratio


def sales_column_profile():
    for column in SALES_COLUMNS:
        values = over(list, SALES, column)
        counts = column, len(SALES), len(SALES) - len(values), len(set(values))
        if column in NUMERIC_COLUMN_TYPES:
            yield *counts, None, None, min(values), max(values), sum(
                value <= 0 for value in values
            )
        else:
            blank_count = sum(not value.strip(" ") for value in values)
            yield *counts, blank_count, max(map(len, values)), None, None, None


def repeated_row_impact():
    for company, rows in group_rows(SALES, "company").items():
        distinct_rows = [
            duplicates[0] for duplicates in group_rows(rows, *SALES_COLUMNS).values()
        ]
        if len(distinct_rows) < len(rows):
            totals = (
                over(sum, records, column)
                for column in ("sales", "revenue")
                for records in (rows, distinct_rows)
            )
            yield company, len(rows), len(distinct_rows), *totals


def stream_price_records():
    messages = drop_nulls(TABLES["laptop_feed"], "company", "year", "price")
    eligible_messages = sorted(
        (m for m in messages if not m["withdrawn"]), key=lambda m: m["message_id"]
    )
    for key, rows in group_rows(eligible_messages, "company", "year").items():
        for index, row in enumerate(rows[1:], 1):
            prev_high, prev_low = (
                over(agg_fn, rows[:index], "price") for agg_fn in (max, min)
            )
            if not prev_low <= row["price"] <= prev_high:
                direction = "high" if row["price"] > prev_high else "low"
                yield row["message_id"], *key, row[
                    "price"
                ], prev_high, prev_low, direction


def quote_desk_job():
    priced_rows = drop_nulls(SALES, "price")
    estimate = build_estimator(SALES)
    options = {
        column: group_rows(drop_nulls(priced_rows, column), column)
        for column in OPTION_COLUMNS
    }
    rows_by_company = options["company"] | {None: priced_rows}
    overheads = {
        company: 0.15 * over(fmean, rows, "price")
        for company, rows in rows_by_company.items()
    }
    for row in REQUESTS:
        overhead, valid_options = overheads.get(row["company"]), options | {
            "company": rows_by_company
        }
        invalid_column = next(
            (
                column
                for column in OPTION_COLUMNS
                if row[column] not in valid_options[column]
            ),
            None,
        )
        if invalid_column is None:
            price = estimate(row) - overheads[None] + overhead
            yield row["request_id"], overhead, price, None, None
            continue
        distance, _, closest_match = min(
            (
                edit_distance(
                    normalize_spelling(row[invalid_column] or ""),
                    normalize_spelling(value),
                ),
                -len(rows),
                value,
            )
            for value, rows in options[invalid_column].items()
        )
        has_suggestion = distance <= 2 and row[invalid_column] is not None
        yield row["request_id"], overhead, None, invalid_column, (
            closest_match if has_suggestion else None
        )


REFERENCE_IMPLEMENTATIONS = {
    reference_fn.__name__: reference_fn
    for reference_fn in (
        stream_investment_ranking,
        stream_price_records,
        stream_component_costs,
        quote_desk_job,
        best_value_models,
        brand_premium,
        company_scorecard,
        component_cost_trend,
        estimator_backtest,
        forecast_backtest,
        investment_pick_stability,
        repeated_row_impact,
        revenue_growth_and_share,
        revenue_trend_forecast,
        sales_column_profile,
        share_scenario_estimates,
    )
}


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    return run_selected(request, lambda name: QUERIES[name](spark, odd_dir).collect())


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(odd_results, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name]())
    assert expected
    assert_rows_equal(odd_results[name].result(), expected)
