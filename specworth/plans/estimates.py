"""Queries that estimate prices for requested configurations and evaluate those estimates."""

from pyspark.sql import DataFrame, SparkSession

from specworth.distributed.workspace import new_scratch_path
from specworth.jobs.estimator import StoredCostModel
from specworth.jobs.quote_desk import QuoteStore
from specworth.operators import (
    cleaning,
    comparables,
    estimator,
    scenarios,
    specifications,
    valuation,
)
from specworth.plans.components import COMPONENT_COSTS_SQL
from specworth.plans.sql_parts import (
    CONFIG_COLUMNS_SQL,
    CONFIG_IS_COMPLETE,
    UNPIVOT_COMPONENTS_SQL,
    price_estimate_sql,
)
from specworth.schema import COMPONENTS
from specworth.sources.tables import read_requests, read_sales, read_scenarios

# Latest year in the sales history. Its laptops are treated as currently on sale.
CURRENT_YEAR = 2025

ESTIMATE_PRICES_SQL = (
    f"SELECT * EXCLUDE (overhead) FROM ({price_estimate_sql('laptop_configs')})"
)


def estimate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its estimated price."""
    model = estimator.CostModel.fit(read_sales(spark, data_dir))
    return estimator.estimate_prices(read_requests(spark, data_dir), model)


ESTIMATE_PRICES_BY_BRAND_SQL = f"""
WITH brands AS (SELECT company, 0.15 * avg(price) AS own FROM laptop_sales GROUP BY company)
SELECT request_id, company, if(company IS NULL, quotes.overhead, own) AS overhead,
       quotes.est_price + if(company IS NULL, 0, own - quotes.overhead) AS est_price
FROM ({price_estimate_sql("laptop_configs")}) AS quotes LEFT JOIN brands USING (company)
"""


def estimate_prices_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices using the overhead of each request's preferred brand."""
    model = estimator.CostModel.fit(read_sales(spark, data_dir))
    quotes = estimator.estimate_prices_by_brand(read_requests(spark, data_dir), model)
    return quotes.select("request_id", "company", "overhead", "est_price")


_REQUESTED_ITEMS_SQL = f"""
SELECT request_id, requested_at, component, value, est_cost
FROM (SELECT * FROM laptop_configs, {UNPIVOT_COMPONENTS_SQL})
LEFT JOIN ({COMPONENT_COSTS_SQL}) USING (component, value)
"""
ITEMISED_QUOTES_SQL = f"""
WITH items AS (
    SELECT request_id, component AS item, value, est_cost AS cost FROM ({_REQUESTED_ITEMS_SQL})
    UNION ALL
    SELECT request_id, 'overhead', NULL, (SELECT 0.15 * avg(price) FROM laptop_sales)
    FROM laptop_configs
)
SELECT *, CASE WHEN count(cost) OVER request = 8 THEN sum(cost) OVER request END AS est_price
FROM items WINDOW request AS (PARTITION BY request_id)
"""


def itemised_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each estimate down into eight line items."""
    model = estimator.CostModel.fit(read_sales(spark, data_dir))
    return estimator.itemised_quotes(read_requests(spark, data_dir), model)


UNKNOWN_OPTIONS_SQL = f"""
WITH blocked AS (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS causes
    FROM ({_REQUESTED_ITEMS_SQL}) WHERE est_cost IS NULL
)
SELECT component, value, count(*) AS requests, count(*) FILTER (causes = 1) AS sole_cause,
       min(requested_at) AS first_requested_at
FROM blocked GROUP BY ALL
"""


def unknown_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unknown component values that prevent requests from being priced."""
    model = estimator.CostModel.fit(read_sales(spark, data_dir))
    return estimator.unknown_options(read_requests(spark, data_dir), model)


def estimate_prices_any_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices after normalizing the spelling of component values."""
    quotes = cleaning.estimate_prices_normalized(
        read_requests(spark, data_dir), read_sales(spark, data_dir)
    )
    return quotes.select("request_id", "est_price")


SHARE_SCENARIO_ESTIMATES_SQL = f"""
WITH proposed AS (
    SELECT scenario, replace(name, '_pct', '') AS component, pct
    FROM share_scenarios UNPIVOT (pct FOR name IN (COLUMNS('_pct$')))
), sound AS (
    SELECT scenario, (100 - sum(pct))::INT AS overhead_pct FROM proposed
    GROUP BY scenario HAVING count(pct) = 7 AND min(pct) >= 0 AND sum(pct) <= 100
), means AS (
    SELECT component, value, avg(price) AS mean, (SELECT avg(price) FROM laptop_sales) AS overall
    FROM laptop_sales, {UNPIVOT_COMPONENTS_SQL} WHERE price IS NOT NULL GROUP BY component, value
), estimates AS (
    SELECT scenario, (sum(pct * mean) + any_value(overhead_pct * overall)) / 100 AS estimate,
           sum(share * mean) + 0.15 * any_value(overall) AS usual
    FROM (SELECT * FROM laptop_configs, {UNPIVOT_COMPONENTS_SQL})
    JOIN means USING (component, value) JOIN proposed USING (component) JOIN sound USING (scenario)
    GROUP BY scenario, request_id HAVING count(*) = 7
)
SELECT scenario, overhead_pct IS NOT NULL AS valid, overhead_pct,
       CASE WHEN valid THEN count(estimate) END AS priced_requests, min(estimate) AS min_estimate,
       avg(estimate) AS mean_estimate, max(estimate) AS max_estimate,
       CASE WHEN valid THEN count(*) FILTER (abs(estimate - usual) > 0.05 * abs(usual)) END
           AS moved_requests
FROM share_scenarios LEFT JOIN sound USING (scenario) LEFT JOIN estimates USING (scenario)
GROUP BY scenario, overhead_pct
"""


def share_scenario_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the price estimates change under each share scenario."""
    return scenarios.share_scenario_estimates(
        read_scenarios(spark, data_dir),
        read_requests(spark, data_dir),
        read_sales(spark, data_dir),
    )


ESTIMATOR_BACKTEST_SQL = f"""
WITH usable AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id FROM laptop_sales WHERE year IS NOT NULL AND price > 0
), history AS (
    SELECT usable.* REPLACE (tested.year AS year)
    FROM (SELECT DISTINCT year FROM usable) AS tested JOIN usable ON usable.year < tested.year
), costs AS (
    SELECT year, component, value, avg(share * price) AS cost
    FROM history, {UNPIVOT_COMPONENTS_SQL} GROUP BY ALL
), errors AS (
    SELECT year, price, CASE WHEN count(cost) = 7 THEN abs(sum(cost) + overhead - price) END AS miss
    FROM (SELECT * FROM usable, {UNPIVOT_COMPONENTS_SQL})
    JOIN (SELECT year, 0.15 * avg(price) AS overhead FROM history GROUP BY year) USING (year)
    LEFT JOIN costs USING (year, component, value)
    GROUP BY row_id, year, price, overhead
)
SELECT year, count(*) AS row_count, count(miss) AS estimated_rows, avg(miss) AS mean_abs_error,
       avg(miss / price) AS mean_rel_error
FROM errors GROUP BY year
"""


def estimator_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the estimator and return its mean errors per year."""
    return valuation.estimator_backtest(read_sales(spark, data_dir))


BRAND_PREMIUM_SQL = f"""
SELECT company, count(*) AS rated_rows, avg(price) AS mean_price, avg(est_price) AS mean_estimate,
       CASE WHEN mean_estimate > 0 THEN mean_price / mean_estimate END AS premium_ratio
FROM ({price_estimate_sql("laptop_sales")}) WHERE price IS NOT NULL AND {CONFIG_IS_COMPLETE}
GROUP BY company
"""


def brand_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's ratio of mean price to mean estimate."""
    return valuation.brand_premium(read_sales(spark, data_dir))


BEST_VALUE_MODELS_SQL = f"""
WITH models AS (
    SELECT year, company, type_name, count(*) AS rated_rows,
           median(est_price / price) AS value_ratio
    FROM ({price_estimate_sql("laptop_sales")})
    WHERE price > 0 AND company IS NOT NULL AND type_name IS NOT NULL AND year IS NOT NULL
        AND {CONFIG_IS_COMPLETE}
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY value_ratio DESC, company, type_name)::INT
           AS position,
       company, type_name, rated_rows, value_ratio
FROM models QUALIFY position <= 10
"""


def best_value_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten models by median ratio of estimated to actual price."""
    return valuation.best_value_models(read_sales(spark, data_dir))


CONFIG_MARKET_PRICES_SQL = f"""
SELECT request_id, count(price) AS matched_rows, min(price) AS min_price, avg(price) AS mean_price,
       max(price) AS max_price, sum(sales)::BIGINT AS total_sales, max(year) AS last_year
FROM laptop_configs AS asked LEFT JOIN (FROM laptop_sales WHERE price > 0) AS sold
    ON {" AND ".join(f"asked.{name} = sold.{name}" for name in COMPONENTS)}
    AND (asked.company IS NULL OR asked.company = sold.company)
GROUP BY request_id
"""


def config_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the historical sale prices of each requested configuration."""
    return comparables.config_market_prices(
        read_requests(spark, data_dir), read_sales(spark, data_dir)
    )


_NEIGHBOURS_IN_ONE_COMPONENT = """
SELECT request_id, '{0}' AS component, sold.{0} AS offered_value, total_sales, mean_price
FROM laptop_configs AS asked JOIN sold USING ({1}) WHERE asked.{0} IS DISTINCT FROM sold.{0}
"""
_NEIGHBOURS_SQL = "UNION ALL".join(
    _NEIGHBOURS_IN_ONE_COMPONENT.format(
        name, ", ".join(c for c in COMPONENTS if c != name)
    )
    for name in COMPONENTS
)
COMPARABLE_CONFIGS_SQL = f"""
WITH sold AS (
    SELECT {CONFIG_COLUMNS_SQL}, sum(sales)::BIGINT AS total_sales, avg(price) AS mean_price FROM laptop_sales
    WHERE price IS NOT NULL AND sales IS NOT NULL AND {CONFIG_IS_COMPLETE} GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY total_sales DESC, component, offered_value
       )::INT AS position,
       component, offered_value, total_sales, mean_price
FROM ({_NEIGHBOURS_SQL}) QUALIFY position <= 3
"""


def comparable_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling configurations differing from each request in one component."""
    return comparables.comparable_configs(
        read_requests(spark, data_dir), read_sales(spark, data_dir)
    )


def quote_desk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the cost model, then use it to quote each request or reject it with a suggestion."""
    path = new_scratch_path(spark, "quote-desk")
    model = StoredCostModel(spark, f"{path}/model")
    model.fit(read_sales(spark, data_dir))
    quote_store = QuoteStore(spark, f"{path}/answers", model)
    quote_store.answer(read_requests(spark, data_dir))
    return quote_store.quotes().union(quote_store.refusals()).drop("refused_value")


def cheapest_suitable_laptop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest laptop on sale that meets or exceeds each request's specs."""
    offers = specifications.get_current_offers(
        read_sales(spark, data_dir), CURRENT_YEAR
    )
    return specifications.cheapest_suitable_laptop(
        read_requests(spark, data_dir), offers
    )
