"""Historical sale prices of requested configurations and their closest matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr

from specworth.distributed.joins import salted_join
from specworth.distributed.ranking import top_n_per_group
from specworth.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from specworth.operators.contexts import CONTEXT_COLUMNS, explode_contexts
from specworth.schema import COMPONENTS


def config_market_prices(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return price statistics, units sold and last year sold for each request's exact configuration.

    Only the preferred company's sales are included, or all sales if the request has no company.
    """
    key_exprs = fingerprint([*COMPONENTS, "company"])
    # Each sale matches both its own company and "no preference", which requests encode as null.
    company_keys = expr(
        "explode(IF(company IS NULL, array(NULL), array(NULL, company)))"
    )
    market_stats = (
        sales.filter("price > 0")
        .dropna(subset=list(COMPONENTS))
        .withColumn("company", company_keys)
        .selectExpr(*key_exprs, "price", "sales", "year")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            count("*").alias("matched_rows"),
            F.min("price").alias("min_price"),
            avg("price").alias("mean_price"),
            F.max("price").alias("max_price"),
            F.sum("sales").alias("total_sales"),
            F.max("year").alias("last_year"),
        )
    )
    request_keys = requests.selectExpr("request_id", *key_exprs)
    joined = salted_join(
        request_keys, market_stats, FINGERPRINT_COLUMNS, "request_id", "left"
    )
    return joined.drop(*FINGERPRINT_COLUMNS).fillna(0, "matched_rows")


def comparable_configs(
    requests: DataFrame, sales: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each request's ``top_n`` best-selling configurations that differ in one component.

    Requested configurations are deduplicated, so each one is evaluated only once.
    """
    config_stats = (
        sales.dropna(subset=["price", "sales", *COMPONENTS])
        .groupBy(*COMPONENTS)
        .agg(F.sum("sales").alias("total_sales"), avg("price").alias("mean_price"))
    )
    candidates = explode_contexts(config_stats, ["total_sales", "mean_price"])
    candidates = candidates.withColumnRenamed("value", "offered_value")
    sort_order = [desc("total_sales"), "component", "offered_value"]
    # Keep one extra row per context, since one may be the requested configuration itself.
    # Lower-ranked rows can never reach a request's ``top_n``.
    top_sellers = top_n_per_group(
        candidates, top_n + 1, sort_order, CONTEXT_COLUMNS
    ).drop("position")

    request_contexts = explode_contexts(
        requests.select(*COMPONENTS).distinct(), FINGERPRINT_COLUMNS
    ).drop("component")
    # Deduplication removes hot keys, so this join can reuse the partitioning of ``top_sellers``.
    same_context = request_contexts.join(
        top_sellers.hint("merge"), list(CONTEXT_COLUMNS)
    )
    neighbours = same_context.filter("value IS DISTINCT FROM offered_value")
    suggestions = top_n_per_group(neighbours, top_n, sort_order, FINGERPRINT_COLUMNS)
    request_keys = requests.selectExpr("request_id", *fingerprint(COMPONENTS))
    return salted_join(
        request_keys, suggestions, FINGERPRINT_COLUMNS, "request_id"
    ).select(
        "request_id",
        "position",
        "component",
        "offered_value",
        "total_sales",
        "mean_price",
    )
