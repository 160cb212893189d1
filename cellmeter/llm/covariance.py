"""Robust Mahalanobis distances within groups, based on minimum covariance determinant (MCD) estimates.

Implements the concentration steps (C-steps) of Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999), with hash-based initialization and ridge regularization.
All groups are fitted at once. Each step only sums moments, so very large groups do not cause skew,
and the linear algebra runs in column expressions, so it scales to any number of groups.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    row_number,
    sqrt,
    transform,
    when,
    xxhash64,
)

from cellmeter.llm.expressions import index_range
from cellmeter.operators.joins import BROADCAST_BYTES, join_lookup
from cellmeter.session import materialize

NUM_STARTS = 8
MAX_STEPS = 30
# Number of C-steps run on every initial estimate. Only the best per cohort is refined further.
_TRIAL_STEPS = 3
_LOG_DETERMINANT_TOLERANCE = 0.05
_BINS_PER_LOG_UNIT = 10
_REWEIGHTING_QUANTILE = 0.975
_FIT_KEYS = ("cohort", "start")


def chi_squared_quantile(probability: float, dimensions: int) -> float:
    """Return a chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that corrects the underestimated covariance of a normal distribution's central ``fraction``."""
    if fraction == 1:
        return 1.0
    variance = 2 / (9 * (dimensions + 2))
    cube_root = (chi_squared_quantile(fraction, dimensions) / (dimensions + 2)) ** (
        1 / 3
    )
    return fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _tril_index(row: int, column: int) -> int:
    """Return the flat index of an entry in a lower triangular matrix packed in row-major order."""
    return row * (row + 1) // 2 + column


def _cholesky(covariance: Column, ridge: Sequence[float]) -> Column:
    """Return the Cholesky factor of ``covariance`` with ``ridge`` added to its diagonal. Both are packed lower triangles."""
    # For each entry (i, j): the offset of row i, the offset of pivot row j, and the column index j.
    entries = array(
        *(
            lit([_tril_index(i, 0), _tril_index(j, 0), j])
            for i in range(len(ridge))
            for j in range(i + 1)
        )
    )

    def append_entry(factor: Column, entry: Column) -> Column:
        row_offset = entry[0]
        pivot_offset = entry[1]
        column = entry[2]
        products = transform(
            index_range(column),
            lambda k: factor[row_offset + k] * factor[pivot_offset + k],
        )
        residual = aggregate(
            products,
            covariance[row_offset + column],
            lambda acc, product: acc - product,
        )
        diagonal = sqrt(greatest(residual, lit(0.0)) + lit(list(ridge))[column])
        off_diagonal = residual / factor[pivot_offset + column]
        return array_append(
            factor, when(row_offset == pivot_offset, diagonal).otherwise(off_diagonal)
        )

    return aggregate(entries, array().cast("array<double>"), append_entry)


class _EllipsoidFitter:
    """Fits DataFrames of ellipsoids, each defined by a ``centre`` and a Cholesky ``factor``, to points ``x0, x1, ...``."""

    def __init__(self, min_stddevs: Sequence[float], n_cohorts: int):
        self._axes = range(len(min_stddevs))
        self._cells = [(i, j) for i in self._axes for j in range(i + 1)]
        self._ball = lit([float(min_stddevs[i]) * (i == j) for i, j in self._cells])
        self._factor = _cholesky(
            col("covariance"), [float(stddev) ** 2 for stddev in min_stddevs]
        )
        self._moments = {"n": "1D"} | {f"s{i}": f"x{i}" for i in self._axes}
        self._moments |= {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells}
        # Each fit is a fixed-width row, so the size of any DataFrame of fits is known in advance.
        self._n_parts = (
            1
            + NUM_STARTS * n_cohorts * 8 * (len(self._moments) + 10) // BROADCAST_BYTES
        )

    def keep(self, fits: DataFrame) -> DataFrame:
        return materialize(fits.repartition(self._n_parts))

    def _sums(self, points: DataFrame, *keys: str) -> DataFrame:
        return points.groupBy(*keys).agg(
            *(expr(f"sum({term}) AS {name}") for name, term in self._moments.items())
        )

    def _from_sums(
        self, sums: DataFrame, fraction: float, *extra_cols: str
    ) -> DataFrame:
        """Estimate ellipsoids from the moment sums of the central ``fraction`` of each cohort's points."""
        correction = _consistency_factor(fraction, len(self._axes))
        centre = ", ".join(f"s{i} / n" for i in self._axes)
        covariance = ", ".join(
            f"{correction!r}D * (s{i}_{j} - s{i} * s{j} / n) / n"
            for i, j in self._cells
        )
        log_determinant = " + ".join(
            f"2 * ln(factor[{_tril_index(i, i)}])" for i in self._axes
        )
        return (
            sums.selectExpr(
                *_FIT_KEYS,
                *extra_cols,
                f"array({centre}) AS centre",
                f"array({covariance}) AS covariance",
            )
            .select(*_FIT_KEYS, *extra_cols, "centre", self._factor.alias("factor"))
            .withColumn("log_determinant", expr(log_determinant))
        )

    def starts(self, points: DataFrame) -> DataFrame:
        """Initialize ``NUM_STARTS`` axis-aligned fits per cohort, centred on points sampled from it (mostly inliers)."""
        sample_hash = xxhash64("start", *(f"x{i}" for i in self._axes))
        candidates = points.withColumn(
            "start", explode(lit(list(range(NUM_STARTS))))
        ).withColumn("draw", sample_hash)
        centres = candidates.groupBy(*_FIT_KEYS).agg(
            array(*(min_by(f"x{i}", "draw") for i in self._axes)).alias("centre")
        )
        return centres.withColumns(
            {"factor": self._ball, "log_determinant": lit(math.inf)}
        )

    def measure(
        self, points: DataFrame, fits: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Add each point's ``squared`` Mahalanobis distance for every fit of its cohort, using forward substitution."""
        if self._n_parts == 1:
            joined = points.join(broadcast(fits), "cohort", how)
        else:
            joined = join_lookup(points, fits, ["cohort"], how)
        for i in self._axes:
            residual = " - ".join(
                [
                    f"x{i} - centre[{i}]",
                    *(f"factor[{_tril_index(i, k)}] * z{k}" for k in range(i)),
                ]
            )
            joined = joined.selectExpr(
                "*", f"({residual}) / factor[{_tril_index(i, i)}] AS z{i}"
            )
        return joined.withColumn(
            "squared", expr(" + ".join(f"z{i} * z{i}" for i in self._axes))
        )

    def concentrate(
        self, points: DataFrame, fits: DataFrame, support: float
    ) -> DataFrame:
        """Run one C-step: refit each ellipsoid to the nearest ``support`` fraction of its points.

        To avoid sorting the points, they are aggregated into distance bins, at most a few hundred per
        fit. The bin at the support cutoff gets a fractional weight, which also handles ties.
        The previous log determinant is kept in ``before``.
        """
        distance_bin = floor(_BINS_PER_LOG_UNIT * log1p("squared"))
        binned = self.measure(points, fits).withColumns(
            {"ring": distance_bin, "before": col("log_determinant")}
        )
        fit_window = Window.partitionBy(*_FIT_KEYS)
        n_remaining = support * F.sum("n").over(fit_window) - (
            F.sum("n").over(fit_window.orderBy("ring")) - col("n")
        )
        bin_sums = self._sums(binned, *_FIT_KEYS, "before", "ring")
        support_bins = bin_sums.withColumn(
            "part", least(n_remaining / col("n"), lit(1.0))
        ).filter("part > 0")
        sums = support_bins.groupBy(*_FIT_KEYS, "before").agg(
            *(expr(f"sum(part * {name}) AS {name}") for name in self._moments)
        )
        return self._from_sums(sums, support, "before")

    def reweight(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Refit each ellipsoid to its inliers: all points within the chi-squared cutoff."""
        is_inlier = col("squared") <= chi_squared_quantile(
            _REWEIGHTING_QUANTILE, len(self._axes)
        )
        # Group before filtering, or the optimizer would inline the whole forward substitution into the predicate.
        sums = self._sums(
            self.measure(points, fits).withColumn("is_ordinary", is_inlier),
            *_FIT_KEYS,
            "is_ordinary",
        )
        return self._from_sums(
            self.keep(sums).filter("is_ordinary"), _REWEIGHTING_QUANTILE
        )


def _select_min_determinant(fits: DataFrame) -> DataFrame:
    by_determinant = Window.partitionBy("cohort").orderBy(
        F.round("log_determinant", 6), "start"
    )
    return (
        fits.withColumn("rank", row_number().over(by_determinant))
        .filter("rank = 1")
        .drop("rank")
    )


def with_robust_distances(
    points: DataFrame, min_stddevs: Sequence[float], support: float, min_cohort: int
) -> DataFrame:
    """Add each point's Mahalanobis ``distance`` from the reweighted MCD estimate of its cohort.

    Each point has a ``vector`` and an array of ``cohorts``, ordered from most to least specific. It is scored against
    the first cohort with at least ``min_cohort`` points; if there is none, its distance is null. ``support`` is the
    fraction of a cohort used for the estimate. The squares of ``min_stddevs`` are added to the covariance diagonal,
    so that a near-constant feature does not make every other value an outlier.
    """
    coordinates = {f"x{i}": col("vector")[i] for i in range(len(min_stddevs))}
    cohort_points = points.withColumns(coordinates).select(
        explode("cohorts").alias("cohort"), *coordinates
    )

    levels = (
        points.groupBy("cohorts")
        .count()
        .select("*", posexplode("cohorts").alias("level", "cohort"))
    )
    large_cohorts = (
        levels.groupBy("cohort")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_cohort)
    )
    eligible_levels = join_lookup(levels, large_cohorts, ["cohort"], "inner").groupBy(
        "cohorts"
    )
    cohort_assignments = materialize(
        eligible_levels.agg(min_by("cohort", "level").alias("cohort"))
    )

    fitter = _EllipsoidFitter(min_stddevs, cohort_assignments.count())
    fits = fitter.starts(cohort_points).join(cohort_assignments, "cohort", "semi")
    for _ in range(_TRIAL_STEPS):
        fits = fitter.keep(fitter.concentrate(cohort_points, fits, support))
    fits = _select_min_determinant(fits)
    for _ in range(MAX_STEPS):
        if fits.filter(
            F.abs(col("before") - col("log_determinant")) > _LOG_DETERMINANT_TOLERANCE
        ).isEmpty():
            break
        fits = fitter.keep(fitter.concentrate(cohort_points, fits, support))

    assigned_points = join_lookup(points, cohort_assignments, ["cohorts"]).withColumns(
        coordinates
    )
    scored_points = fitter.measure(
        assigned_points, fitter.reweight(cohort_points, fits), "left"
    )
    return scored_points.select(
        *points.columns, F.round(sqrt("squared"), 6).alias("distance")
    )
