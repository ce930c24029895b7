"""Price quote requests using only a stored cost model, or report why they were rejected."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from specworth.distributed.joins import null_safe_join, materialize_lookup
from specworth.distributed.near_texts import fuzzy_join
from specworth.distributed.workspace import materialize
from specworth.functions.text import normalize_component_value
from specworth.jobs.estimator import StoredCostModel
from specworth.operators.estimator import itemised_quotes, total_cost
from specworth.schema import OPTION_COLUMNS, COMPONENTS, OVERHEAD
from specworth.sources.store import CommitLog

RESPONSE_SCHEMA = (
    "request_id bigint, overhead double, est_price double, "
    "refused_field string, refused_value string, suggestion string"
)

# Maximum edit distance for a suggested value, after normalizing case and whitespace.
MAX_SUGGESTION_EDITS = 2


class RefusedRequestError(ValueError):
    """Raised when a request contains a value that is not in the cost model."""


def price_requests(requests: DataFrame, model: StoredCostModel) -> DataFrame:
    """Compute each request's ``overhead`` (brand-specific if a brand is given) and ``est_price``.

    If a request has values that are not in the model, ``refused_field`` is the first such field
    and the price is null. ``suggestion`` is the closest valid value by edit distance, with ties
    broken by the highest sales row count.
    """
    null_checks = {name: f"{name}_est_cost IS NULL" for name in COMPONENTS}
    null_checks["company"] = f"{OVERHEAD} IS NULL"
    field_cases = " ".join(
        f"WHEN {check} THEN '{name}'" for name, check in null_checks.items()
    )
    value_cases = " ".join(
        f"WHEN {check} THEN {name}" for name, check in null_checks.items()
    )
    requests_with_costs = model.load().with_costs(requests, by_brand=True)
    responses = materialize(
        requests_with_costs.select(
            "request_id",
            OVERHEAD,
            total_cost().alias("est_price"),
            expr(f"CASE {field_cases} END AS refused_field"),
            expr(f"CASE {value_cases} END AS refused_value"),
        )
    )
    join_keys = ["refused_field", "refused_value"]
    rejected_values = responses.select(*join_keys).dropna().distinct()
    valid_values = model.choices().withColumnRenamed("field", "refused_field")
    matches = fuzzy_join(
        materialize(
            rejected_values.withColumn(
                "asked", normalize_component_value(col("refused_value"))
            )
        ),
        materialize(
            valid_values.withColumn("known", normalize_component_value(col("value")))
        ),
        ["refused_field"],
        MAX_SUGGESTION_EDITS,
    )
    best_match = expr("min_by(value, struct(edits, -row_count, value)) AS suggestion")
    return null_safe_join(
        responses,
        materialize_lookup(matches.groupBy(*join_keys).agg(best_match)),
        join_keys,
        "left",
    )


def quote_single_request(
    model: StoredCostModel, options: Mapping[str, str | None]
) -> DataFrame:
    """Return one request's itemised quote; raise ``RefusedRequestError`` if it has no price."""
    option_columns = {
        name: lit(options.get(name)).cast("string") for name in OPTION_COLUMNS
    }
    request = model.table.spark.range(1).toDF("request_id").withColumns(option_columns)
    line_items = itemised_quotes(request, model.load(), by_brand=True).drop(
        "request_id"
    )
    if line_items.first().est_price is None:
        response = price_requests(request, model).first()
        hint = (
            ""
            if response.suggestion is None
            else f"; did you mean {response.suggestion!r}?"
        )
        raise RefusedRequestError(
            f"{response.refused_value!r} is no {response.refused_field}{hint}"
        )
    return line_items


class QuoteStore(CommitLog):
    """Responses to the latest batch of requests. Quotes and rejections are committed atomically."""

    def __init__(self, spark: SparkSession, path: str, model: StoredCostModel) -> None:
        super().__init__(spark, path)
        self.model = model

    def answer(self, requests: DataFrame) -> None:
        """Price ``requests`` and overwrite the stored responses."""
        outcome = expr("IF(refused_field IS NULL, 'quoted', 'refused')")
        responses = price_requests(requests, self.model).withColumn("outcome", outcome)
        self.commit(responses.write.partitionBy("outcome").parquet)

    def quotes(self) -> DataFrame:
        """Return the successfully priced requests."""
        return self.scan([self.latest_number()], RESPONSE_SCHEMA, "outcome=quoted")

    def refusals(self) -> DataFrame:
        """Return the rejected requests, each with its invalid field and an optional suggestion."""
        return self.scan([self.latest_number()], RESPONSE_SCHEMA, "outcome=refused")
