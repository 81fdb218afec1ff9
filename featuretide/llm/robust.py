"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

Starting from the medians, each concentration step selects the fraction of a group closest to the
current estimate and recomputes its mean and covariance, which lowers the determinant (Rousseeuw and
Van Driessen, "A fast algorithm for the minimum covariance determinant estimator", 1999).

Each step is a single aggregation of moments per group and narrow distance bucket (shell). Partial
aggregation reduces a group of any size to a bounded number of rows before the shuffle, and the
estimates stay in a DataFrame.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, expr, floor, lit, log1p, posexplode

from featuretide.llm.batches import map_rows
from featuretide.llm.corpus import materialised
from featuretide.operators.joins import broadcast_if_small, lookup_join

_ESTIMATES_SCHEMA = "group long, centre array<double>, whitening array<double>, log_det double, gain double"
_SHELLS_PER_LOG_UNIT = 64
_BINS_PER_LOG_UNIT = 128
# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349


def fit_mcd(
    df: DataFrame,
    least_spreads: Sequence[float],
    *,
    support: float = 0.75,
    min_rows: int = 1,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Fit an MCD estimate to the ``vector`` column of each ``group`` of at least ``min_rows`` rows.

    Returns the ``centre`` and ``whitening`` matrix that :func:`squared_distance` needs.
    The squares of ``least_spreads`` are added to the variances to avoid a singular covariance.
    ``support`` is the fraction of rows used for each estimate. Iteration stops when no
    log-determinant decreases by more than ``tolerance``.
    """
    n_dims = len(least_spreads)
    estimates = materialised(_initial_estimates(df, least_spreads, min_rows))
    # For broadcast sizing, one estimate is roughly as large as n_dims rows of a narrow table.
    equivalent_rows = estimates.count() * n_dims
    terms = [lit(1.0), *(col("vector")[i] for i in range(n_dims))]
    moments = array(*(F.sum(a * b) for a, b in combinations_with_replacement(terms, 2)))
    shell = floor(log1p(squared_distance(n_dims)) * _SHELLS_PER_LOG_UNIT)
    update_estimates = partial(
        _concentration_step, least_spreads=least_spreads, support=support
    )

    for _ in range(max_steps):
        shells = (
            lookup_join(df, broadcast_if_small(estimates, equivalent_rows), ["group"])
            .groupBy("group", "log_det", shell.alias("shell"))
            .agg(moments.alias("moments"))
            .repartition("group")
            .sortWithinPartitions("group", "shell")
        )
        estimates = materialised(map_rows(shells, update_estimates, _ESTIMATES_SCHEMA))
        if estimates.filter(col("gain") > tolerance).isEmpty():
            break
    return broadcast_if_small(
        estimates.select("group", "centre", "whitening"), equivalent_rows
    )


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector`` given ``centre`` and ``whitening``."""
    whitened = (
        " + ".join(
            f"whitening[{i * n_dims + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return expr(" + ".join(f"pow({component}, 2)" for component in whitened))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half = dof / 2, value / 2
    powers = (shape + k for k in range(int(half) * 2 + 60))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initial_estimates(
    df: DataFrame, least_spreads: Sequence[float], min_rows: int
) -> DataFrame:
    """Initialise estimates from medians and IQRs, approximated with asinh-scaled histograms."""
    min_scales = np.array(least_spreads)

    def estimate_groups(bins: Iterable[tuple]) -> Iterator[tuple]:
        for group, group_rows in groupby(bins, itemgetter(0)):
            axes = groupby(group_rows, itemgetter(1))
            histograms = [
                np.array([row[2:] for row in axis_rows]).T for _, axis_rows in axes
            ]
            if histograms[0][1].sum() >= min_rows:
                quartiles = [
                    np.quantile(
                        bin_ids,
                        [0.25, 0.5, 0.75],
                        weights=counts,
                        method="inverted_cdf",
                    )
                    for bin_ids, counts in histograms
                ]
                q1, centre, q3 = (
                    np.sinh(np.transpose(quartiles) / _BINS_PER_LOG_UNIT) * min_scales
                )
                scales = np.hypot((q3 - q1) / _NORMAL_IQR, min_scales)
                yield group, centre.tolist(), np.diag(
                    1 / scales
                ).ravel(), math.inf, math.inf

    bin_ids = (
        F.round(asinh(col("vector")[axis] / min_scale) * _BINS_PER_LOG_UNIT).cast(
            "long"
        )
        for axis, min_scale in enumerate(least_spreads)
    )
    bins = df.select("group", posexplode(array(*bin_ids)).alias("axis", "bin"))
    bin_counts = bins.groupBy(*bins.columns).count().repartition("group")
    return map_rows(
        bin_counts.sortWithinPartitions("group", "axis"),
        estimate_groups,
        _ESTIMATES_SCHEMA,
    )


def _concentration_step(
    shells: Iterable[tuple], least_spreads: Sequence[float], support: float
) -> Iterator[tuple]:
    """Re-estimate each group from its innermost shells, weighting the last one fractionally."""
    n_dims = len(least_spreads)
    upper = np.triu_indices(n_dims + 1)
    # Consistency correction: truncating a normal distribution scales its covariance by this factor.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(support, n_dims), n_dims + 2) / support
    )
    for (group, prev_log_det), group_rows in groupby(shells, itemgetter(0, 1)):
        moments = np.array([row[-1] for row in group_rows])
        counts = moments[:, 0]
        remaining_support = support * counts.sum() - (np.cumsum(counts) - counts)
        totals = np.clip(remaining_support / counts, 0, 1) @ moments
        means = np.zeros((n_dims + 1, n_dims + 1))
        means[upper] = means.T[upper] = totals / totals[0]

        centre = means[0, 1:]
        covariance = (means[1:, 1:] - np.outer(centre, centre)) / shrinkage
        cholesky_factor = np.linalg.cholesky(
            covariance + np.diag(np.square(least_spreads))
        )
        log_det = 2 * float(np.log(np.diag(cholesky_factor)).sum())
        yield group, centre, np.linalg.inv(
            cholesky_factor
        ).ravel(), log_det, prev_log_det - log_det
