"""Per-cohort minimum covariance determinant (MCD) estimation using DataFrame aggregations.

The estimate is the mean and covariance of the most concentrated fraction of a cohort's points. It
is computed with Rousseeuw and Van Driessen's concentration steps (C-steps): select the points
closest to the previous estimate, then refit. Each step is a single pass over all points with
partial aggregation before the shuffle, so it scales to cohorts of any size.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.stages import stage_table
from cellmeter.operators.skew import skew_aware_join

_BINS_PER_MIN_SCALE = 8
_SHELLS_PER_DOUBLING = 16
_STANDARD_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)
_LOG_DET_TOLERANCE = 0.001


def fit_robust_covariance(
    points: DataFrame,
    least_spreads: Sequence[float],
    support_fraction: float = 0.75,
    max_steps: int = 20,
) -> DataFrame:
    """Fit an MCD estimate per cohort from rows of (cohort, `point`: array of doubles).

    Returns (cohort, size, center, precision, log_det), where `precision` is the upper triangle of
    the inverse covariance. `support_fraction` is the fraction of points used in the estimate.
    `least_spreads` must be positive; their squares are added to the variances so the covariance
    stays invertible even for identical points. Stops early once all determinants have converged.
    """
    estimates = stage_table(
        _initialize_from_quartiles(points, least_spreads), "estimates"
    )
    for _ in range(max_steps):
        updated_estimates = _run_concentration_step(
            points, estimates, least_spreads, support_fraction
        )
        estimates = stage_table(updated_estimates, "estimates")
        if estimates.filter(F.col("change") > _LOG_DET_TOLERANCE).isEmpty():
            break
    return estimates.drop("change")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` given `center` and `precision`."""
    deltas = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{index}] * {deltas[i]} * {deltas[j]}"
        for index, (i, j) in enumerate(_upper_triangle_indices(dimensions))
    )
    return F.greatest(F.expr(" + ".join(terms)), F.lit(0.0))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty cube root transformation."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _initialize_from_quartiles(
    points: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Compute an outlier-resistant initial estimate from medians and interquartile ranges."""
    axes = range(len(least_spreads))
    quartiles = [
        F.expr(
            f"min(if(axis = {i} AND 4 * reached >= {quartile} * size, bin, null)) q{i}_{quartile}"
        )
        for i in axes
        for quartile in (1, 2, 3)
    ]
    covariances = [
        f"pow((q{i}_3 - q{i}_1) / {_STANDARD_NORMAL_IQR}, 2) * {int(i == j)} c{i}_{j}"
        for i, j in _upper_triangle_indices(len(axes))
    ]
    center = f"array({', '.join(f'q{i}_2' for i in axes)}) center"
    cohort_quartiles = (
        _build_cumulative_histograms(points, least_spreads)
        .groupBy("cohort", "size")
        .agg(*quartiles)
    )
    moments = cohort_quartiles.selectExpr(
        "cohort", "size", "0D log_det", center, *covariances
    )
    return _invert_covariance(moments, least_spreads)


def _build_cumulative_histograms(
    points: DataFrame, least_spreads: Sequence[float]
) -> DataFrame:
    """Return a cumulative histogram per cohort and axis as (cohort, size, axis, bin, reached).

    `bin` is the bin midpoint and `reached` is the number of points in or below that bin. Bins are
    aggregated independently, so a large cohort is distributed across many tasks.
    """
    bin_width = F.lit([min_scale / _BINS_PER_MIN_SCALE for min_scale in least_spreads])[
        F.col("axis")
    ]
    axis_window = Window.partitionBy("cohort", "axis")
    return (
        points.select("cohort", F.posexplode("point").alias("axis", "value"))
        .groupBy(
            "cohort",
            "axis",
            (F.rint(F.col("value") / bin_width) * bin_width).alias("bin"),
        )
        .count()
        .withColumn("size", F.sum("count").over(axis_window))
        .withColumn("reached", F.sum("count").over(axis_window.orderBy("bin")))
        .drop("count")
    )


def _run_concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    least_spreads: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Run one C-step: aggregate points into distance bins (shells) and refit on the nearest ones.

    The shell that crosses `support_fraction` gets a fractional weight, which also handles ties.
    """
    axes = range(len(least_spreads))
    axis_pairs = _upper_triangle_indices(len(least_spreads))
    terms = {"n": "1D", **{f"s{i}": f"point[{i}]" for i in axes}}
    terms |= {f"s{i}_{j}": f"point[{i}] * point[{j}]" for i, j in axis_pairs}
    shell = F.floor(_SHELLS_PER_DOUBLING * F.log2(squared_distance(len(axes)) + 1e-6))
    preceding_count = F.sum("n").over(
        Window.partitionBy("cohort").orderBy("shell")
    ) - F.col("n")
    shell_weight = F.least(
        (support_fraction * F.col("size") - preceding_count) / F.col("n"), F.lit(1.0)
    )
    weighted_sums = (
        skew_aware_join(points, estimates, "cohort")
        .groupBy("cohort", "size", "log_det", shell.alias("shell"))
        .agg(*(F.expr(f"sum({term}) {name}") for name, term in terms.items()))
        .withColumn("counted", F.greatest(shell_weight, F.lit(0.0)))
        .groupBy("cohort", "size", "log_det")
        .agg(*(F.expr(f"sum(counted * {name}) {name}") for name in terms))
    )
    # Truncating a normal distribution shrinks its covariance, so apply a consistency correction.
    scaled_cutoff = chi_square_quantile(support_fraction, len(axes)) / (len(axes) + 2)
    correction = support_fraction / _wilson_hilferty_normal(len(axes) + 2).cdf(
        scaled_cutoff ** (1 / 3)
    )
    covariances = [
        f"{correction}D * (s{i}_{j} - s{i} * s{j} / n) / n c{i}_{j}"
        for i, j in axis_pairs
    ]
    center = f"array({', '.join(f's{i} / n' for i in axes)}) center"
    moments = weighted_sums.selectExpr(
        "cohort", "size", "log_det", center, *covariances
    )
    return _invert_covariance(moments, least_spreads)


def _invert_covariance(moments: DataFrame, least_spreads: Sequence[float]) -> DataFrame:
    """Invert the covariance in columns `c<i>_<j>` by applying the sweep operator to each pivot.

    The sweep is a fold over an array, because Spark would collapse chained projections into a
    single expression of exponential size.
    """
    axes = range(len(least_spreads))

    def get_regularized_entry(i: int, j: int) -> Column:
        return F.col(f"c{min(i, j)}_{max(i, j)}") + (
            least_spreads[i] ** 2 if i == j else 0
        )

    matrix = F.array(
        *(F.array(*(get_regularized_entry(i, j) for j in axes)) for i in axes)
    )
    initial_state = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    upper_triangle = ", ".join(
        f"-swept.matrix[{i}][{j}]" for i, j in _upper_triangle_indices(len(axes))
    )
    return moments.withColumn(
        "swept", F.aggregate(F.lit(list(axes)), initial_state, _sweep)
    ).selectExpr(
        "cohort",
        "size",
        "center",
        f"array({upper_triangle}) precision",
        "swept.log_det",
        "abs(swept.log_det - log_det) change",
    )


def _sweep(state: Column, k: Column) -> Column:
    pivot_row = F.get(state["matrix"], k)
    pivot = F.get(pivot_row, k)

    def sweep_row(row: Column, i: Column) -> Column:
        def sweep_entry(value: Column, j: Column) -> Column:
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(value - F.get(row, k) * F.get(pivot_row, j) / pivot)
            )

        return F.transform(row, sweep_entry)

    matrix = F.transform(state["matrix"], sweep_row)
    log_det = state["log_det"] + F.ln(pivot)
    return F.struct(matrix.alias("matrix"), log_det.alias("log_det"))
