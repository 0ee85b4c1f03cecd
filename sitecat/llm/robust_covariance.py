"""Minimum covariance determinant (MCD) estimation for many groups at once, using only built-in Spark functions.

The estimate is the mean and covariance of the ``support`` fraction of a group with the smallest covariance
determinant. Starting from the medians, each concentration step (Rousseeuw and Van Driessen, 1999) refits on the
rows closest to the previous fit, lowering the determinant until it converges to a local minimum. Each step is one
pass over the data: moments are aggregated into narrow distance bins, and the closest bins are combined.
Groups are only aggregated, never collected, so they can be of any size.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.columns import make_struct
from sitecat.llm.execution import store

# Convergence threshold: stop once no group's log determinant decreases by more than this.
TOLERANCE = 0.01
_BINS_PER_DOUBLING = 32


def fit_mcd(
    points_df: DataFrame, resolution: Sequence[float], support: float, min_rows: int
) -> DataFrame:
    """Fit an MCD model to each ``group`` that has at least ``min_rows`` vectors ``x``.

    Returns each group's ``center`` and ``precision``, the flattened inverse covariance matrix.

    ``resolution`` is the smallest meaningful spread in each dimension. Its square is added to the variance,
    so the covariance stays invertible when a dimension is constant within the support subset.
    """
    n_dims = len(resolution)
    models_df = store(
        _initial_estimates(points_df, resolution, min_rows), "covariances"
    )
    while not models_df.filter(F.col("gain") > TOLERANCE).isEmpty():
        models_df = store(
            _concentration_step(points_df, models_df, resolution, support, n_dims),
            "covariances",
        )
    return models_df.select("group", "center", "precision")


def squared_mahalanobis(
    x: Column, center: Column, precision: Column, n_dims: int
) -> Column:
    """Return the squared Mahalanobis distance from ``center`` of a vector with ``n_dims`` dimensions."""
    delta = [x[i] - center[i] for i in range(n_dims)]
    terms = [
        precision[i * n_dims + j] * delta[i] * delta[j] * (1 + (i != j))
        for i, j in _upper_triangle_indices(n_dims)
    ]
    return F.abs(reduce(add, terms))


def chi_square_cdf(value: float, dof: int) -> float:
    half_value, shape = value / 2, dof / 2
    log_terms = (
        (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        for k in range(int(value) + 100)
    )
    return math.fsum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _initial_estimates(
    points_df: DataFrame, resolution: Sequence[float], min_rows: int
) -> DataFrame:
    """Initialize centers from the medians and variances from the interquartile ranges.

    Values are rounded to limit the number of distinct values that the exact percentile holds in memory.
    """
    n_dims = len(resolution)
    steps = [min_spread / 8 for min_spread in resolution]
    rounded = [F.round(F.col("x")[i] / step) * step for i, step in enumerate(steps)]
    quartiles = F.array(*[F.percentile(value, [0.25, 0.5, 0.75]) for value in rounded])
    stats_df = points_df.groupBy("group").agg(
        F.count("*").alias("rows"), quartiles.alias("quartiles")
    )
    q1, median, q3 = (
        [F.col("quartiles")[i][quartile] for i in range(n_dims)]
        for quartile in range(3)
    )
    inv_variances = [
        1 / (((q3[i] - q1[i]) / 1.349) ** 2 + resolution[i] ** 2) for i in range(n_dims)
    ]
    return stats_df.filter(F.col("rows") >= min_rows).select(
        "group",
        F.array(*median).alias("center"),
        F.array(
            *[
                inv_variances[i] if i == j else F.lit(0.0)
                for i in range(n_dims)
                for j in range(n_dims)
            ]
        ).alias("precision"),
        F.lit(math.inf).alias("log_determinant"),
        F.lit(math.inf).alias("gain"),
    )


def _concentration_step(
    points_df: DataFrame,
    models_df: DataFrame,
    resolution: Sequence[float],
    support: float,
    n_dims: int,
) -> DataFrame:
    x = F.col("x")
    index_pairs = _upper_triangle_indices(n_dims)
    distance = squared_mahalanobis(x, F.col("center"), F.col("precision"), n_dims)
    moments = {f"m{i}": x[i] for i in range(n_dims)} | {
        f"m{i}_{j}": x[i] * x[j] for i, j in index_pairs
    }
    bins_df = (
        skew_safe_join(points_df, models_df, "group", "inner")
        .groupBy(
            "group",
            "log_determinant",
            F.floor(F.log2(distance + 1e-3) * _BINS_PER_DOUBLING).alias("ring"),
        )
        .agg(
            F.count("*").alias("rows"),
            *[F.avg(value).alias(name) for name, value in moments.items()],
        )
    )
    row_count = F.col("rows")
    group_window = Window.partitionBy("group")
    remaining = support * F.sum(row_count).over(group_window) - (
        F.sum(row_count).over(group_window.orderBy("ring")) - row_count
    )
    # Give the boundary bin a partial weight so that equidistant rows are treated equally.
    support_df = bins_df.withColumn("taken", F.least(row_count, remaining)).filter(
        F.col("taken") > 0
    )
    means_df = support_df.groupBy("group", "log_determinant").agg(
        *[
            (F.sum(F.col(name) * F.col("taken")) / F.sum("taken")).alias(name)
            for name in moments
        ]
    )
    # For normal data, the support subset underestimates the covariance by this factor.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )

    def covariance(i: int, j: int) -> Column:
        raw_cov = F.col(f"m{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}")
        return raw_cov * consistency_factor + (resolution[i] ** 2 if i == j else 0.0)

    cov_matrix = F.array(
        *[covariance(i, j) for i in range(n_dims) for j in range(n_dims)]
    )
    return means_df.withColumn("inverted", _invert_matrix(cov_matrix, n_dims)).select(
        "group",
        F.array(*[f"m{i}" for i in range(n_dims)]).alias("center"),
        F.col("inverted.cells").alias("precision"),
        F.col("inverted.log_determinant"),
        (F.col("log_determinant") - F.col("inverted.log_determinant")).alias("gain"),
    )


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Invert a flattened positive-definite matrix with the sweep operator.

    Returns a struct of the inverse (``cells``) and the ``log_determinant`` of the input.
    """

    def sweep(state: Column, k: Column) -> Column:
        cells = state["cells"]
        pivot = cells[k * (n_dims + 1)]

        def update_cell(cell: Column, index: Column) -> Column:
            i = F.floor(index / n_dims).cast("int")
            j = index % n_dims
            reduced = cell - cells[i * n_dims + k] * cells[k * n_dims + j] / pivot
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), cell / pivot)
                .otherwise(reduced)
            )

        return make_struct(
            cells=F.transform(cells, update_cell),
            log_determinant=state["log_determinant"] + F.log(pivot),
        )

    def negate_cells(state: Column) -> Column:
        return state.withField("cells", F.transform(state["cells"], lambda cell: -cell))

    pivot_indices = F.sequence(F.lit(0), F.lit(n_dims - 1))
    return F.aggregate(
        pivot_indices,
        make_struct(cells=matrix, log_determinant=0.0),
        sweep,
        negate_cells,
    )
