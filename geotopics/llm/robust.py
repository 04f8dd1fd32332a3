"""Minimum covariance determinant (MCD) estimation for any number of cohorts at once, using built-in Spark functions.

Based on Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999). A concentration step (C-step) refits the mean and covariance to the rows nearest the current fit, which
lowers the determinant. C-steps run from two initial estimates, classical and median-based, and the fit with the
lower determinant is kept. Rows are only aggregated, so a cohort of any size is distributed across all tasks.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    struct,
)

from geotopics.plans.joins import LookupTable

_SHELLS_PER_DOUBLING = 8
_IQR_PER_STDDEV = 1.349
_LOG_DETERMINANT_TOLERANCE = 0.01
_COHORTS_PER_PARTITION = 2000


class RobustGaussian:
    """Robust Gaussian fits and Mahalanobis distances for vectors stored in the columns `x0`, `x1`, and so on.

    `resolutions` gives a minimum standard deviation for each dimension. Its square is added to the variance
    as regularisation, so a feature that is constant in most rows does not make the covariance singular.
    `support` is the fraction of each cohort's rows used in the fit.
    """

    def __init__(self, resolutions: Sequence[float], support: float) -> None:
        if not 0.5 <= support < 1 or min(resolutions) <= 0:
            raise ValueError(
                "support must be from 0.5 to below 1, and resolutions positive"
            )
        self._resolutions = resolutions
        self._support = support
        self._axes = range(len(resolutions))
        self._pairs = list(combinations_with_replacement(self._axes, 2))

    def fit(self, vectors: DataFrame) -> DataFrame:
        """Estimate each `cohort`'s means `m{i}`, precision matrix `p{i}_{j}` for i <= j, and `log_determinant`.

        Iteration continues only while some fit improves on its own lowest determinant, which guarantees termination.
        """
        fits = LookupTable(self._inverted(self._starts(vectors)), cohorts=count("*"))
        num_partitions = 1 + fits.measured["cohorts"] // _COHORTS_PER_PARTITION
        improvement = math.inf
        while improvement > _LOG_DETERMINANT_TOLERANCE:
            refitted = self._inverted(
                self._concentrated(fits.join(vectors, ["cohort"]))
            )
            fits = LookupTable(
                refitted.coalesce(num_partitions),
                gain=F.max(col("least_yet") - col("log_determinant")),
            )
            improvement = fits.measured["gain"] or 0

        # Consistency correction: the central rows of a normal sample underestimate its covariance by a known factor.
        num_dims = len(self._axes)
        correction = self._support / chi_square_cdf(
            chi_square_quantile(self._support, num_dims), num_dims + 2
        )
        moments = [f"m{i}" for i in self._axes] + [
            f"c{i}_{j} * {correction}D AS c{i}_{j}" for i, j in self._pairs
        ]
        best_fit = min_by(struct("*"), struct("log_determinant", "start")).alias("fit")
        final_fits = self._inverted(
            fits.rows.groupBy("cohort")
            .agg(best_fit)
            .select("fit.*")
            .selectExpr("cohort", *moments)
        )
        return final_fits.drop(*(f"c{i}_{j}" for i, j in self._pairs))

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of each row's vector from the fit joined to it."""
        terms = (
            f"{1 + (i != j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        )
        return expr(" + ".join(terms))

    def _starts(self, vectors: DataFrame) -> DataFrame:
        summary = vectors.groupBy("cohort").agg(
            *(expr(f"avg(x{i}) AS m{i}") for i in self._axes),
            *(expr(f"covar_pop(x{i}, x{j}) AS c{i}_{j}") for i, j in self._pairs),
            *(
                expr(f"percentile_approx(x{i}, array(0.25, 0.5, 0.75), 1000) AS q{i}")
                for i in self._axes
            ),
        )
        classical_fit = [f"m{i}" for i in self._axes] + [
            f"c{i}_{j}" for i, j in self._pairs
        ]
        median_fit = [f"q{i}[1] AS m{i}" for i in self._axes] + [
            f"{int(i == j)} * pow((q{i}[2] - q{i}[0]) / {_IQR_PER_STDDEV}D, 2) AS c{i}_{j}"
            for i, j in self._pairs
        ]
        initial_fits = (
            f"struct({idx} AS start, {', '.join(fit)})"
            for idx, fit in enumerate([classical_fit, median_fit])
        )
        return summary.selectExpr(
            "cohort",
            "double(NULL) AS least_yet",
            f"inline(array({', '.join(initial_fits)}))",
        )

    def _concentrated(self, vectors_with_fits: DataFrame) -> DataFrame:
        """Run one C-step: compute the mean and covariance of each fit's nearest rows in a single pass.

        Rows are aggregated into narrow distance buckets (`shell`). Buckets are included nearest first, the last
        with a fractional weight, until they cover exactly the support fraction. Tied rows thus get equal weight.
        """
        bucket = floor(
            _SHELLS_PER_DOUBLING * log2(greatest(self.squared_distance(), lit(1 / 64)))
        )
        moment_terms = {f"s{i}": f"x{i}" for i in self._axes} | {
            f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs
        }
        bucket_sums = vectors_with_fits.groupBy(
            "cohort", "start", bucket.alias("shell")
        ).agg(
            count("*").alias("n"),
            expr(
                "max(nvl2(least_yet, least(least_yet, log_determinant), double('inf'))) AS least_yet"
            ),
            *(expr(f"sum({term}) AS {name}") for name, term in moment_terms.items()),
        )
        support_size = f"{self._support}D * sum(n) OVER (PARTITION BY cohort, start)"
        preceding_count = "sum(n) OVER (PARTITION BY cohort, start ORDER BY shell) - n"
        weighted = bucket_sums.selectExpr(
            "*",
            f"greatest(0, least(1, ({support_size} - ({preceding_count})) / n)) AS taken",
        )
        raw_moments = weighted.groupBy("cohort", "start").agg(
            F.max("least_yet").alias("least_yet"),
            *(
                expr(f"sum(taken * {name}) / sum(taken * n) AS {name}")
                for name in moment_terms
            ),
        )
        means = (f"s{i} AS m{i}" for i in self._axes)
        covariances = (f"s{i}_{j} - s{i} * s{j} AS c{i}_{j}" for i, j in self._pairs)
        return raw_moments.selectExpr(
            "cohort", "start", "least_yet", *means, *covariances
        )

    def _inverted(self, moments: DataFrame) -> DataFrame:
        """Add the inverse and log-determinant of the regularised covariance `c{i}_{j}`, using the sweep operator."""

        def entry_col(i: int, j: int) -> str:
            return f"p{min(i, j)}_{max(i, j)}"

        def build_sweep_expr(i: int, j: int, k: int) -> str:
            if i == j == k:
                return f"-1 / {entry_col(k, k)}"
            if k in (i, j):
                return f"{entry_col(i, j)} / {entry_col(k, k)}"
            return f"{entry_col(i, j)} - {entry_col(i, k)} * {entry_col(k, j)} / {entry_col(k, k)}"

        # Sweeping every pivot of a matrix yields its negated inverse, so start from the negated matrix.
        entry_exprs = (
            f"-c{i}_{j} - {(i == j) * self._resolutions[i] ** 2}D AS {entry_col(i, j)}"
            for i, j in self._pairs
        )
        df = moments.selectExpr("*", "0D AS log_determinant", *entry_exprs)
        for k in self._axes:
            entry_exprs = (
                f"{build_sweep_expr(i, j, k)} AS {entry_col(i, j)}"
                for i, j in self._pairs
            )
            log_det_expr = (
                f"log_determinant + ln(-{entry_col(k, k)}) AS log_determinant"
            )
            df = df.selectExpr(*moments.columns, log_det_expr, *entry_exprs)
        return df


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for `dof` degrees of freedom using the Wilson-Hilferty transformation."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def chi_square_cdf(value: float, dof: int) -> float:
    """Approximate the chi-square CDF. This is the inverse of `chi_square_quantile`."""
    return _wilson_hilferty_normal(dof).cdf((value / dof) ** (1 / 3))


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance))
