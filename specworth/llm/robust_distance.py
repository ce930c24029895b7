"""Per-group Mahalanobis distances based on minimum covariance determinant (MCD) estimates.

The MCD estimate is the mean and covariance of the most concentrated subset of a group, which makes
it robust to outliers. It is computed with the concentration steps (C-steps) of Rousseeuw and Van
Driessen (1999) from two deterministic initial estimates, then refitted on all inliers.

All groups are fitted together. Each step is a single aggregation of the points into narrow distance
bins, so large groups stay distributed and neither points nor estimates are collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, least, lit, min_by, row_number

from specworth.distributed.joins import (
    maybe_broadcast,
    fits_broadcast,
    null_safe_join,
    materialize_lookup,
)
from specworth.distributed.workspace import materialize, temporary_tables

_BINS_PER_LOG_UNIT = 64
_IQR_PER_STDDEV = 1.349
_REWEIGHTING_QUANTILE = 0.975

# Points are quantized to this grid so that their sums are exact regardless of summation order.
_GRID_RESOLUTION = 1024


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Return the chi-square CDF at ``value`` with ``dimensions`` degrees of freedom."""
    powers = (dimensions / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(k * math.log(value / 2) - value / 2 - math.lgamma(k + 1))
        for k in powers
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dimensions
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dimensions) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustDistance:
    """Computes each row's robust Mahalanobis distance within its group.

    ``floors`` maps feature columns to standard deviation floors. Each floor is squared and added to
    its feature's variance, so a near-constant feature does not make every differing row an outlier.
    ``support`` is the fraction of a group used for the estimate. Iteration stops when no
    log-determinant decreases by more than ``tolerance``, or after ``max_steps``.

    Points are deduplicated within each group so that duplicates cannot dominate the estimate. A
    group with fewer than ``min_points`` falls back to a coarser group, formed by dropping trailing
    grouping columns.
    """

    floors: Mapping[str, float]
    support: float = 0.75
    min_points: int = 100
    tolerance: float = 0.02
    max_steps: int = 30

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.support < 1 and self.floors and min(self.floors.values()) > 0
        ):
            raise ValueError("expected 0.5 <= support < 1 and positive floors")

    def measure(
        self, df: DataFrame, group_cols: Sequence[str], fitted_on: str = "true"
    ) -> DataFrame:
        """Add each row's ``distance`` from its group's estimate to a materialized DataFrame.

        Estimates are fitted on rows matching the SQL predicate ``fitted_on``. Null is a valid group
        key. The distance is null if any feature is null or the whole table has too few points.
        """
        feature_axes = zip(self.floors, self._axes)
        coordinates = [
            f"rint({name} * {_GRID_RESOLUTION}) / {_GRID_RESOLUTION} AS {axis}"
            for name, axis in feature_axes
        ]
        training_df = df.filter(fitted_on).dropna(subset=list(self.floors))
        with temporary_tables(df.sparkSession) as store:
            points = store(training_df.selectExpr(*group_cols, *coordinates).distinct())
            cohort_lookup = materialize_lookup(
                self._cohort_of_group(df, points, group_cols)
            )
            cohort_points = points.selectExpr(
                f"explode({_rollup_keys(group_cols)}) AS cohort", *self._axes
            )
            estimates = self._estimates(
                store(
                    null_safe_join(
                        cohort_points, cohort_lookup, ["cohort"], "left_semi"
                    )
                )
            )
        with_cohort = null_safe_join(
            df.selectExpr("*", *coordinates), cohort_lookup, group_cols, "left"
        )
        joined = null_safe_join(with_cohort, estimates, ["cohort"], "left")
        return joined.select(
            *df.columns, expr(f"sqrt({self._squared_distance}) AS distance")
        )

    @property
    def _axes(self) -> list[str]:
        return [f"x{n}" for n in range(len(self.floors))]

    @property
    def _pairs(self) -> list[tuple[str, str]]:
        return list(combinations_with_replacement(self._axes, 2))

    @property
    def _squared_distance(self) -> str:
        terms = (
            f"{1 if a == b else 2}D * {a}_{b} * ({a} - mean_{a}) * ({b} - mean_{b})"
            for a, b in self._pairs
        )
        return f"abs({' + '.join(terms)})"

    @property
    def _terms(self) -> dict[str, str]:
        """Per-point SQL terms that sum to the sufficient statistics for mean and covariance."""
        products = {f"sum_{a}_{b}": f"{a} * {b}" for a, b in self._pairs}
        return {"points": "1D"} | {f"sum_{a}": a for a in self._axes} | products

    def _sums(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self._terms.items()]

    def _cohort_of_group(
        self, df: DataFrame, points: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Map each group to its ``cohort``: the finest rollup level with enough points."""
        combined = df.selectExpr(*group_cols, "0 AS points").union(
            points.selectExpr(*group_cols, "1")
        )
        sizes = combined.groupBy(*group_cols).agg(F.sum("points").alias("points"))
        rollups = sizes.selectExpr(
            "*", f"posexplode({_rollup_keys(group_cols)}) AS (width, cohort)"
        )
        cohorts = rollups.groupBy("cohort").agg(F.sum("points").alias("total"))
        eligible = null_safe_join(
            rollups, cohorts.filter(col("total") >= self.min_points), ["cohort"]
        )
        return eligible.groupBy(*group_cols).agg(
            min_by("cohort", "width").alias("cohort")
        )

    def _estimates(self, points: DataFrame) -> DataFrame:
        estimates = materialize(self._inverted(self._starts(points)))
        can_broadcast = fits_broadcast(estimates)
        for step in range(self.max_steps):
            joined = null_safe_join(
                points, maybe_broadcast(can_broadcast, estimates), ["cohort"]
            )
            estimates = materialize(self._concentrated(joined))
            if (
                step
                and not estimates.filter(
                    f"earlier - log_det > {self.tolerance}"
                ).count()
            ):
                break
        rank = row_number().over(
            Window.partitionBy("cohort").orderBy("log_det", "start")
        )
        best = estimates.withColumn("place", rank).filter("place = 1")
        threshold = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self.floors))
        joined = null_safe_join(
            points, maybe_broadcast(can_broadcast, best), ["cohort"]
        )
        inliers = joined.filter(f"{self._squared_distance} <= {threshold}D")
        sums = inliers.groupBy("cohort").agg(*self._sums())
        return maybe_broadcast(
            can_broadcast, materialize(self._from_sums(sums, _REWEIGHTING_QUANTILE))
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Return two initial estimates per cohort: mean/covariance and median/IQR."""
        quartiles = (
            expr(
                f"percentile_approx({a}, array(0.25, 0.5, 0.75), 1000) AS quartiles_{a}"
            )
            for a in self._axes
        )
        stats = points.groupBy("cohort").agg(*self._sums(), *quartiles)
        robust = {f"mean_{a}": f"quartiles_{a}[1]" for a in self._axes}
        for a in self._axes:
            stddev = f"(quartiles_{a}[2] - quartiles_{a}[0]) / {_IQR_PER_STDDEV}"
            robust[f"{a}_{a}"] = f"pow({stddev}, 2)"
        initial_exprs = (
            f"IF(start = 0, {classical}, {robust.get(name, '0D')}) AS {name}"
            for name, classical in self._moments(1.0).items()
        )
        exploded = stats.selectExpr("*", "explode(array(0, 1)) AS start")
        return exploded.selectExpr("cohort", "start", *initial_exprs)

    def _concentrated(self, points_with_estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit on the nearest ``support`` fraction, prorating the last bin."""
        distance_bin = expr(
            f"floor(ln(1 + {self._squared_distance}) * {_BINS_PER_LOG_UNIT}) AS ring"
        )
        prev_log_det = F.max("log_det").alias("earlier")
        bins = points_with_estimates.groupBy("cohort", "start", distance_bin).agg(
            prev_log_det, *self._sums()
        )
        estimate_window = Window.partitionBy("cohort", "start")
        n_closer = F.sum("points").over(estimate_window.orderBy("ring")) - col("points")
        n_remaining = (
            ceil(self.support * F.sum("points").over(estimate_window)) - n_closer
        )
        weighted_bins = bins.withColumn(
            "part", least(n_remaining / col("points"), lit(1.0))
        )
        sums = (
            weighted_bins.filter("part > 0")
            .groupBy("cohort", "start", "earlier")
            .agg(*(expr(f"sum(part * {name}) AS {name}") for name in self._terms))
        )
        return self._from_sums(sums, self.support)

    def _moments(self, scale: float) -> dict[str, str]:
        means = {f"mean_{a}": f"sum_{a} / points" for a in self._axes}
        return means | {
            f"{a}_{b}": f"{scale}D * (sum_{a}_{b} - sum_{a} * sum_{b} / points) / points"
            for a, b in self._pairs
        }

    def _from_sums(self, sums: DataFrame, fraction: float) -> DataFrame:
        """Compute estimates from a cohort's central ``fraction``, correcting for trimmed tails."""
        dimensions = len(self.floors)
        scale = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dimensions), dimensions + 2
        )
        other_cols = (name for name in sums.columns if name not in self._terms)
        moments = (f"{value} AS {name}" for name, value in self._moments(scale).items())
        return self._inverted(sums.selectExpr(*other_cols, *moments))

    def _inverted(self, estimates: DataFrame) -> DataFrame:
        """Regularize each covariance matrix, replace it with its inverse, and add its ``log_det``.

        Applying the sweep operator to every axis of a symmetric matrix yields its negated inverse,
        and the product of the pivots is its determinant (Goodnight, 1979).
        """
        ridge = {(a, a): floor**2 for a, floor in zip(self._axes, self.floors.values())}
        matrix_rows = (
            ", ".join(
                f"{'_'.join(sorted((a, b), key=self._axes.index))} + {ridge.get((a, b), 0)}D"
                for b in self._axes
            )
            for a in self._axes
        )
        sweep_expr = f"""aggregate(
            sequence(0, {len(self._axes) - 1}),
            struct(0D AS log_det, array({", ".join(f"array({row})" for row in matrix_rows)}) AS m),
            (s, k) -> struct(
                s.log_det + ln(s.m[k][k]) AS log_det,
                transform(s.m, (entries, i) -> transform(entries, (entry, j) -> CASE
                    WHEN i = k AND j = k THEN -1 / entry
                    WHEN i = k OR j = k THEN entry / s.m[k][k]
                    ELSE entry - entries[k] * s.m[k][j] / s.m[k][k] END)) AS m))"""
        inverse = {
            f"{a}_{b}": f"-swept.m[{self._axes.index(a)}][{self._axes.index(b)}]"
            for a, b in self._pairs
        }
        other_cols = [name for name in estimates.columns if name not in inverse]
        return estimates.selectExpr(*other_cols, f"{sweep_expr} AS swept").selectExpr(
            *other_cols,
            "swept.log_det",
            *(f"{value} AS {name}" for name, value in inverse.items()),
        )


def _rollup_keys(group_cols: Sequence[str]) -> str:
    """Build SQL for a row's rollup keys, ordered from its own group up to the whole table."""
    values = f"array({', '.join(f'string({name})' for name in group_cols)})"
    keys = (
        f"to_json(slice({values}, 1, {depth}))"
        for depth in range(len(group_cols), -1, -1)
    )
    return f"array({', '.join(keys)})"
