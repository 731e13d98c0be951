"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame operations.

The estimate is the mean and covariance of the subset of a cohort with the smallest covariance determinant. It is
approximated with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the points closest to the
current estimate and refit on them. Two deterministic initializations are tried: the medians and the means.

Two data-driven regularizers keep the covariance invertible. Each variance is floored at the points' mean sampling
variance, which matters for features that are 0 for most points. Correlations are shrunk by the fraction expected by
chance in a cohort of that size (Schaefer and Strimmer, 2005).

Each step is a single pass over all points. Points are pre-aggregated into narrow distance bins before the shuffle, and
bins are selected by increasing distance, with a fractional weight on the last. No cohort is ever sorted or collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log,
    log2,
    min_by,
    posexplode,
    struct,
)

from careledger.operators.lookups import Lookup
from careledger.operators.sequences import cumulative_frame

_BINS_PER_DOUBLING = 16
# Rounding to this many decimal places bounds the number of distinct values buffered when computing quartiles.
_QUARTILE_PLACES = 3
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def chi_squared_cdf(x: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    if x <= 0:
        return 0.0
    shape, half_x = dof / 2, x / 2
    terms = range(int(half_x + 12 * math.sqrt(half_x)) + 40)
    return sum(
        math.exp((shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that encloses the given probability mass of a normal distribution."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for points with ``dimensions`` features, fitted on a ``support`` fraction of each cohort.

    Iteration stops when no cohort improves on its lowest log determinant by more than ``tolerance``. The variance floor
    bounds the log determinant from below, which guarantees termination.
    """

    dimensions: int
    support: float = 0.75
    min_points: int = 30
    tolerance: float = 0.02

    def __post_init__(self) -> None:
        if not 0.5 <= self.support < 1 or self.tolerance <= 0:
            raise ValueError(
                "the support must be from a half to below 1, and the tolerance positive"
            )

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit an ``estimate`` for each cohort with at least ``min_points`` rows.

        ``points`` is scanned once per step and has columns ``cohort``, ``point`` and ``noise`` (the positive sampling
        variance of each feature). An estimate is a struct of ``centre``, mean ``noise``, ``log_determinant`` and
        ``whitening``: the inverse of the covariance's Cholesky factor, stored as a row-major lower triangle.
        """
        estimates = Lookup.of(self._starts(points), ["cohort"])
        for step in count():
            estimates = Lookup.of(
                self._concentrate(estimates.join_to(points.drop("noise"), "inner")),
                ["cohort"],
            )
            if step and estimates.rows.filter(col("gain") > self.tolerance).isEmpty():
                break
        sort_key = struct(F.round("estimate.log_determinant", 9), "start")
        fitted_params = struct("centre", "covariance", "noise", "size")
        best = estimates.rows.groupBy("cohort").agg(
            min_by(fitted_params, sort_key).alias("best")
        )
        # Apply a consistency correction, since the central subset of a normal distribution underestimates its variance.
        cutoff = chi_squared_quantile(self.support, self.dimensions)
        correction = self.support / chi_squared_cdf(cutoff, self.dimensions + 2)
        return self._factorise(best.select("cohort", "best.*"), correction).select(
            "cohort", "estimate"
        )

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of the ``point`` column under the ``estimate`` column."""
        terms = [[] for _ in range(self.dimensions)]
        for index, (i, j) in enumerate(self._cells):
            terms[i].append(
                f"estimate.whitening[{index}] * (point[{j}] - estimate.centre[{j}])"
            )
        return expr(" + ".join(f"pow({' + '.join(row)}, 2)" for row in terms))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(self.dimensions) for j in range(i + 1)]

    def _starts(self, points: DataFrame) -> DataFrame:
        def build_array(template: str) -> Column:
            return expr(
                f"array({', '.join(template.format(i=i) for i in range(self.dimensions))})"
            )

        cohort_stats = points.groupBy("cohort").agg(
            F.count("*").alias("size"),
            build_array(
                f"percentile(round(point[{{i}}], {_QUARTILE_PLACES}), array(0.25, 0.5, 0.75))"
            ).alias("quartiles"),
            build_array("avg(point[{i}])").alias("means"),
            build_array("avg(noise[{i}])").alias("noise"),
        )
        centres = posexplode(array(build_array("quartiles[{i}][1]"), "means")).alias(
            "start", "centre"
        )
        variance_template = (
            f"pow((quartiles[{{0}}][2] - quartiles[{{0}}][0]) / {_NORMAL_IQR}, 2)"
        )
        covariance = array(
            *(
                expr(variance_template.format(i) if i == j else "0D")
                for i, j in self._cells
            )
        )
        eligible_cohorts = cohort_stats.filter(col("size") >= self.min_points)
        initial_estimates = eligible_cohorts.select(
            "cohort", "size", "noise", centres, covariance.alias("covariance")
        )
        return self._factorise(initial_estimates).withColumn("least", lit(math.inf))

    def _concentrate(self, points: DataFrame) -> DataFrame:
        """Run one C-step: refit each cohort on the ``support`` fraction of points closest to its current estimate."""
        point = col("point")
        dimensions = range(self.dimensions)
        moments = {f"x{i}": point[i] for i in dimensions} | {
            f"x{i}_{j}": point[i] * point[j] for i, j in self._cells
        }
        distance_bin = floor(
            log2(self.squared_distance() + 2.0**-10) * _BINS_PER_DOUBLING
        )
        state = {"least": col("least"), "size": col("size")} | {
            f"v{i}": col("noise")[i] for i in dimensions
        }
        bins = points.groupBy("cohort", "start", distance_bin.alias("shell")).agg(
            F.count("*").alias("n"),
            *(F.max(value).alias(name) for name, value in state.items()),
            *(F.sum(moment).alias(name) for name, moment in moments.items()),
        )
        cohort_window = Window.partitionBy("cohort", "start")
        n = col("n")
        n_support = ceil(F.sum(n).over(cohort_window) * self.support)
        n_closer = F.sum(n).over(cumulative_frame(cohort_window.orderBy("shell"))) - n
        selected_bins = bins.withColumn(
            "part", least((n_support - n_closer) / n, lit(1.0))
        ).filter(col("part") > 0)
        means = selected_bins.groupBy("cohort", "start").agg(
            *(F.max(name).alias(name) for name in state),
            *(
                expr(f"sum(part * {name}) / sum(part * n)").alias(name)
                for name in moments
            ),
        )
        centre = array(*(f"x{i}" for i in dimensions)).alias("centre")
        covariance = array(
            *(expr(f"x{i}_{j} - x{i} * x{j}") for i, j in self._cells)
        ).alias("covariance")
        noise = array(*(f"v{i}" for i in dimensions)).alias("noise")
        estimates = self._factorise(
            means.select("cohort", "start", "least", "size", noise, centre, covariance)
        )
        log_det = col("estimate.log_determinant")
        return estimates.withColumns(
            {"gain": col("least") - log_det, "least": least("least", log_det)}
        )

    def _factorise(self, cohorts: DataFrame, correction: float = 1.0) -> DataFrame:
        """Add the ``estimate`` for a ``centre`` and ``covariance``. Column ``si`` is variance i; ``li_j`` and ``wi_j``
        are entry (i, j) of the Cholesky factor and its inverse. Each refers to earlier ones by lateral column alias.
        """
        cov = {
            cell: f"covariance[{index}] * {correction}D"
            for index, cell in enumerate(self._cells)
        }
        exprs = [
            f"greatest({cov[i, i]}, noise[{i}]) AS s{i}" for i in range(self.dimensions)
        ]
        squared_corrs = [
            f"pow({cov[i, j]}, 2) / s{i} / s{j}" for i, j in self._cells if i != j
        ] or ["0"]
        corr_variance = " + ".join(
            f"pow(1 - {squared_corr}, 2)" for squared_corr in squared_corrs
        )
        shrinkage = f"greatest(({corr_variance}) / greatest({' + '.join(squared_corrs)}, 1e-12), 1) / size"
        exprs.append(f"greatest(1 - {shrinkage}, 0) AS trust")
        for i, j in self._cells:
            cov_entry = f"s{i}" if i == j else f"{cov[i, j]} * trust"
            residual = " - ".join(
                [cov_entry, *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
            )
            exprs.append(
                f"{f'sqrt({residual})' if i == j else f'({residual}) / l{j}_{j}'} AS l{i}_{j}"
            )
        for i, j in self._cells:
            partial_sum = " + ".join(f"l{i}_{k} * w{k}_{j}" for k in range(j, i))
            exprs.append(
                f"{f'-({partial_sum})' if partial_sum else 1} / l{i}_{i} AS w{i}_{j}"
            )
        estimate = struct(
            "centre",
            "noise",
            sum(2 * log(f"l{i}_{i}") for i in range(self.dimensions)).alias(
                "log_determinant"
            ),
            array(*(f"w{i}_{j}" for i, j in self._cells)).alias("whitening"),
        )
        return cohorts.selectExpr("*", *exprs).select(
            *cohorts.columns, estimate.alias("estimate")
        )
