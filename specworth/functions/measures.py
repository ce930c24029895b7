"""Arithmetic shared by the analyses."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Count, sum and sum of squares of integer values. They are exact, so rows can be retracted.
POWER_SUM_COLUMNS = ("value_count", "value_total", "value_squares")

# Relative tolerance for floating-point error in a mean or standard deviation.
_ROUNDING_TOLERANCE = 1e-14


def revenue() -> Column:
    """Return price times units sold as a BIGINT, or null if either is null."""
    return expr("CAST(price AS BIGINT) * sales")


def percent_of(amount: Column, percent: Column | int) -> Column:
    """Return the given percentage of ``amount``, unrounded."""
    return amount.cast("double") * percent / 100


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide one column by another, returning null unless the denominator is positive."""
    return expr(f"IF({denominator} > 0, {numerator} / {denominator}, NULL)")


def truncated_mean(sum_expr: str, count_expr: str) -> Column:
    """Return the integer mean, truncated toward zero, or null if the count is 0."""
    return expr(f"{sum_expr} div nullif({count_expr}, 0)")


def power_terms(value: str, weight: str) -> dict[str, str]:
    """Return the SQL term that ``weight`` rows with an integer ``value`` add to each power sum."""
    decimal_value = f"CAST({value} AS DECIMAL(19, 0))"
    return dict(
        zip(
            POWER_SUM_COLUMNS,
            (
                weight,
                f"{decimal_value} * {weight}",
                f"{decimal_value} * {value} * {weight}",
            ),
        )
    )


def power_sums(value: str, weight: str) -> list[Column]:
    """Return aggregates for ``POWER_SUM_COLUMNS``, counting each value ``weight`` times."""
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in power_terms(value, weight).items()
    ]


def stddev_from_sums() -> Column:
    """Compute the population standard deviation from a row's ``POWER_SUM_COLUMNS``.

    The sum of squares is centred in exact arithmetic, which avoids catastrophic cancellation when
    the spread is tiny relative to the mean.
    """
    count = "nullif(value_count, 0)"
    quotient = f"(value_total div {count})"
    remainder = f"(value_total % {count})"
    centred_squares = f"value_squares - {quotient} * (value_total + {remainder})"
    return expr(
        f"sqrt(double({centred_squares}) / {count} - pow(double({remainder}) / {count}, 2))"
    )


def max_deviation(mean: str, stddev: str, num_stddevs: float) -> Column:
    """Return the maximum distance from the mean that is within ``num_stddevs`` standard deviations.

    A small tolerance keeps values exactly on the boundary in range despite floating-point error.
    """
    threshold = f"{float(num_stddevs)}D * {stddev}"
    return expr(f"{threshold} + {_ROUNDING_TOLERANCE} * (abs({mean}) + {threshold})")
